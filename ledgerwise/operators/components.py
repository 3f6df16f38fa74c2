"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir, remove_work_dir
from .joins import lookup


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node that has a link: the smallest node it can reach.

    ``links`` holds pairs of long numbers in the columns ``a`` and ``b``.  Direction and
    repeats do not matter, a node linked only to itself is a component of one, and pairs with
    a null are left out.

    Two rewrites alternate until nothing changes: every node hangs its larger neighbours on
    the smallest one it knows, then every node hangs its smaller neighbours there.  The
    number of rounds grows with the logarithm of the longest chain.  Each round's links are
    written to the shared folder, so a lost executor costs part of a round, and the round
    before is deleted.  A hub's links are split over tasks (:func:`~.joins.lookup`).
    """
    spark = links.sparkSession
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    alone = pairs.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    down = pairs.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high <> low")

    def store(pairs: DataFrame) -> str:
        path = new_work_dir(spark, "links")
        pairs.distinct().write.parquet(path)
        return path

    path, before = store(down), None
    while True:
        down = spark.read.schema("high long, low long").parquet(path)
        state = down.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        both = down.unionByName(down.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("found"))
        hung = (lookup(down, least, ["low"])
                .select("high", F.least("low", "found").alias("low")).distinct())
        least = hung.groupBy("high").agg(F.min("low").alias("found"))
        hung = lookup(hung, least, ["high"])
        after = store(hung.select(F.explode(F.array(
            F.struct("high", F.col("found").alias("low")),
            F.struct(F.col("low").alias("high"), F.col("found").alias("low")))).alias("x"))
            .select("x.high", "x.low").where("high <> low"))
        remove_work_dir(spark, path)
        path, before = after, state
    members = down.select(F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("component"))
    return members.unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
