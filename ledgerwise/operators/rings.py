"""Money that goes round: rings of three accounts in which each pays the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import exact
from ..sources.tables import stored_by_size


def three_account_rings(edges: DataFrame) -> DataFrame:
    """``a, b, c, transfers, money`` of every ring a -> b -> c -> a, written from its smallest account.

    Parallel transfers count as one link, of which ``money`` is the smallest total in the ring.
    Each pair of accounts belongs to the one with fewer partners, so no account, however
    many partners it has, holds more than about the square root of twice all pairs, and the
    pairs that are put together stay few.
    """
    links = stored_by_size(edges.where("src <> dst").groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("n"), F.sum(exact("amount")).alias("total")))
    up = F.col("src") < F.col("dst")
    pairs = stored_by_size(links.groupBy(F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")).agg(
        F.max(up).alias("up"), F.max(~up).alias("down")))
    partners = pairs.select(F.explode(F.array("low", "high")).alias("account")).groupBy("account").agg(
        F.count(F.lit(1)).alias("partners"))
    place = F.struct("partners", "account")
    placed = (pairs.join(partners.select(F.col("account").alias("low"), place.alias("low_place")), "low")
              .join(partners.select(F.col("account").alias("high"), place.alias("high_place")), "high"))
    turned = F.col("low_place") > F.col("high_place")
    owned = stored_by_size(placed.select(
        F.least("low_place", "high_place")["account"].alias("x"), F.greatest("low_place", "high_place").alias("y"),
        F.when(turned, F.col("down")).otherwise(F.col("up")).alias("there"),
        F.when(turned, F.col("up")).otherwise(F.col("down")).alias("back")))

    # Two partners of x that may close a ring, as bare account numbers: they are by far the most rows.
    one = owned.select("x", F.col("y").alias("y_place"), F.col("there").alias("xy"), F.col("back").alias("yx"))
    two = owned.select("x", F.col("y").alias("z_place"), F.col("there").alias("xz"), F.col("back").alias("zx"))
    met = one.join(two, "x").where("y_place < z_place and (xy and zx or xz and yx)").select(
        "x", F.col("y_place.account").alias("y"), F.col("z_place.account").alias("z"),
        F.expr("xy and zx").alias("by_y"), F.expr("xz and yx").alias("by_z"))
    last = owned.select(F.col("x").alias("y"), F.col("y.account").alias("z"), F.col("there").alias("yz"), F.col("back").alias("zy"))

    def ring(exists: str, *nodes: str):
        """The ring over ``nodes`` if all links exist, turned so that the smallest account comes first."""
        a, b, c = (F.col(node) for node in nodes)
        return F.when(F.expr(exists), F.when((a < b) & (a < c), F.struct(a.alias("a"), b.alias("b"), c.alias("c"))).when(
            b < c, F.struct(b.alias("a"), c.alias("b"), a.alias("c"))).otherwise(F.struct(c.alias("a"), a.alias("b"), b.alias("c"))))

    rings = F.array_compact(F.array(ring("by_y and yz", "x", "y", "z"), ring("by_z and zy", "x", "z", "y")))
    found = met.join(last, ["y", "z"]).select(F.explode(rings).alias("ring")).select("ring.*")
    for way in ("ab", "bc", "ca"):
        found = found.join(links.select(F.col("src").alias(way[0]), F.col("dst").alias(way[1]), F.struct("n", "total").alias(way)), list(way))
    return found.select("a", "b", "c", (F.col("ab.n") + F.col("bc.n") + F.col("ca.n")).alias("transfers"),
                        F.least("ab.total", "bc.total", "ca.total").cast("double").alias("money"))
