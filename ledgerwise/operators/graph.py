"""Transfer-graph operators: edge lists, vertex lists, degrees, top-k and PageRank.

The graph is two DataFrames: ``vertices(account_id)`` and ``edges(src, dst, amount)``.
Parallel edges (same endpoints, another amount) and self-loops are kept; identical
repeated rows count once.

Scale notes
-----------
* Degrees are ``groupBy`` counts; hub accounts (a few receive or send a large share of
  all transfers) are combined map-side before the shuffle.
* PageRank first collapses parallel edges into one weighted edge per (src, dst) and
  keeps that edge table persisted, in blocks by sender with busy senders split.  The rank
  vector (one row per vertex) is broadcast when its counted size allows and otherwise
  dealt to the blocks, so the edge table is never shuffled inside the loop.  Edges to one
  account lie together while ranks are broadcast, so that a task adds up what an account
  receives and a round shuffles about one row per account, not one per edge.
  Each round's ranks are checkpointed into the shared checkpoint folder, which cuts
  lineage and lets a lost executor recompute one round instead of the whole history.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, new_work_dir
from ..sources.tables import stored_by_size
from .components import connected_components
from .joins import BROADCAST_MAX_ROWS, lookup


def edges_of(transfers: DataFrame) -> DataFrame:
    """Distinct ``(src, dst, amount)`` rows: repeated identical records count once."""
    return transfers.select("src", "dst", "amount").distinct()


def vertices_of(edges: DataFrame) -> DataFrame:
    """``account_id`` of every endpoint."""
    return edges.select(F.explode(F.array("src", "dst")).alias("account_id")).distinct()


def edge_counts(edges: DataFrame) -> DataFrame:
    """``account_id, n_edges``: edges touching each vertex, a self-loop counted once."""
    ends = edges.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("account_id"))
    return ends.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_edges"))


def build_graph(transfers: DataFrame, edge_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Vertices with their edge counts, and the edge list written to ``edge_dir``."""
    edges = edges_of(transfers)
    if edge_dir is not None:
        edges.write.mode("overwrite").parquet(edge_dir)
        edges = edges.sparkSession.read.parquet(edge_dir)
    return edge_counts(edges), edges


def in_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("dst").alias("account_id")).agg(F.count(F.lit(1)).alias("degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("account_id")).agg(F.count(F.lit(1)).alias("degree"))


def total_degrees(edges: DataFrame) -> DataFrame:
    """In plus out degree; a self-loop counts twice."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("account_id"))
    return ends.groupBy("account_id").agg(F.count(F.lit(1)).alias("degree"))


def degree_table(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``account_id, in_degree, out_degree, degree`` for every vertex (0 without edges)."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("account_id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("account_id"), F.lit(1).alias("i"), F.lit(0).alias("o")))).alias("e"))
    agg = ends.groupBy(F.col("e.account_id").alias("account_id")).agg(
        F.sum("e.i").cast("bigint").alias("in_degree"), F.sum("e.o").cast("bigint").alias("out_degree"))
    out = vertices.join(agg, "account_id", "left").select(
        "account_id", F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"))
    return out.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def top_k(scores: DataFrame, value_col: str, k: int = 5, key: str = "account_id") -> DataFrame:
    """``rank, key, value_col`` of the k highest values, ties to the smaller key."""
    order = [F.col(value_col).desc(), F.col(key).asc()]
    top = scores.select(key, value_col).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key, value_col)


def sender_blocks(edges: DataFrame, block_edges: int) -> tuple[DataFrame, DataFrame]:
    """Weighted edges in blocks, and ``src, blocks``: how many blocks each sender has.

    Parallel edges become one of their summed weight; an account's weights add up to 1.  The
    edges of an account that sends more than ``block_edges`` are dealt over several blocks.
    """
    senders = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_n")).withColumn(
        "blocks", F.ceil(F.col("out_n") / block_edges).cast("int"))
    links = lookup(edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult")), senders, ["src"])
    weighted = links.select("src", F.pmod(F.xxhash64("dst"), F.col("blocks")).cast("int").alias("block"), "dst",
                            (F.col("mult") / F.col("out_n")).alias("w"))
    return weighted, senders.select("src", "blocks")


def passed_on(ranks: DataFrame, weighted: DataFrame, small: bool) -> DataFrame:
    """``account_id, s``: the rank that each account receives in one round.

    The ranks go to the edges: to every task if they are few, otherwise to the block that holds
    a sender's edges, and to each of its blocks if it has several.  The edges stay where they are.
    """
    sent = ranks.where("blocks > 0").select(
        F.col("account_id").alias("src"), "rank", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    sent = F.broadcast(sent) if small else sent.hint("shuffle_hash")
    return (weighted.join(sent, ["src", "block"]).groupBy(F.col("dst").alias("account_id"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("s")))


def pagerank(vertices: DataFrame, edges: DataFrame, reset: float = 0.15, tol: float = 1e-4,
             max_iter: int = 500, broadcast_max_rows: int = BROADCAST_MAX_ROWS,
             check_every: int = 3, block_edges: int = 1_000_000) -> DataFrame:
    """``account_id, rank``: fixed point of r(v) = reset + (1-reset) * sum r(u)/out(u).

    Sums run over edges u -> v with parallel edges counted; vertices without out-edges
    pass nothing on and ranks are not rescaled (they average near 1).  Iterates from
    r = 1 until no rank moves by ``tol`` or more in a round (looked at every
    ``check_every`` rounds, so a run may take up to ``check_every - 1`` extra rounds,
    which only brings it closer to the fixed point).  Each round's ranks are
    checkpointed to the shared folder: a round refers to the previous ranks twice, so
    without the cut the plan would double every round, and a lost executor recomputes
    only the current round.
    """
    spark = vertices.sparkSession
    ensure_checkpoint_dir(spark)
    weighted, senders = sender_blocks(edges, block_edges)
    weighted = stored_by_size(weighted, "dst")
    small = vertices.count() <= broadcast_max_rows
    if not small:
        weighted = weighted.repartition(weighted.count() // block_edges + 1, "src", "block")
    weighted = weighted.persist(StorageLevel.MEMORY_AND_DISK)
    ranks = stored_by_size(vertices.join(senders.withColumnRenamed("src", "account_id"), "account_id", "left")
                           .select("account_id", F.lit(1.0).alias("rank"), F.coalesce("blocks", F.lit(0)).alias("blocks")))
    try:
        for round_no in range(1, max_iter + 1):
            new_rank = F.lit(reset) + F.lit(1.0 - reset) * F.coalesce(F.col("s"), F.lit(0.0))
            stepped = (ranks.join(passed_on(ranks, weighted, small), "account_id", "left")
                       .select("account_id", new_rank.alias("rank"), "blocks",
                               F.abs(new_rank - F.col("rank")).alias("delta")))
            stepped = stepped.checkpoint(eager=True)
            ranks = stepped.drop("delta")
            if round_no % check_every == 0 or round_no == max_iter:
                moved = stepped.agg(F.max("delta")).first()[0]
                if moved is None or moved < tol:
                    return ranks.drop("blocks")
        raise RuntimeError(f"ranks still moved by {moved} after {max_iter} rounds")
    finally:
        weighted.unpersist()


def threshold_subgraph(transfers: DataFrame, min_amount: float = 990.0) -> tuple[DataFrame, DataFrame]:
    """Edges above ``min_amount`` with string ids ``src_dst_cents``, and the touched vertices.

    The filter comes first, so only accounts touched by a kept edge remain.
    """
    kept = edges_of(transfers.where(F.col("amount") > min_amount))
    cents = F.round(F.col("amount") * 100).cast("bigint")
    edges = kept.select(F.concat_ws("_", F.col("src").cast("string"), F.col("dst").cast("string"),
                                    cents.cast("string")).alias("edge_id"), "src", "dst", "amount")
    return edges, vertices_of(kept)


def transfer_summary(edges: DataFrame) -> DataFrame:
    """``n, src, dst, amount``: edge count and the largest edge (ties: smaller src, dst)."""
    best = F.min_by(F.struct("src", "dst", "amount"),
                    F.struct((-F.col("amount")).alias("a"), F.col("src"), F.col("dst")))
    return edges.agg(F.count(F.lit(1)).alias("n"), best.alias("b")).select(
        "n", F.col("b.src").alias("src"), F.col("b.dst").alias("dst"), F.col("b.amount").alias("amount"))


def graph_rankings(vertices: DataFrame, edges: DataFrame, **pagerank_args) -> DataFrame:
    """``account_id, in_degree, out_degree, degree, rank`` for every vertex."""
    degrees = degree_table(vertices, edges)
    ranks = pagerank(vertices, edges, **pagerank_args)
    return degrees.join(ranks, "account_id")


def write_vertices(vertices: DataFrame, name: str) -> str:
    """Write a vertex list under the shared work folder and return its path."""
    path = new_work_dir(vertices.sparkSession, name)
    vertices.write.mode("overwrite").parquet(path)
    return path


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Pairs of distinct accounts that send to each other: ``a, b, n_ab, sum_ab, n_ba,
    sum_ba`` with ``a < b``.

    Edges are first aggregated to one row per ordered pair, then that table is joined to
    itself on the reversed pair: the join key is the pair, so a hub account's many
    partners spread over many keys.
    """
    pairs = (edges.where(F.col("src") != F.col("dst")).groupBy("src", "dst")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")))
    ab = pairs.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("a"), F.col("dst").alias("b"), F.col("n").alias("n_ab"), F.col("total").alias("sum_ab"))
    ba = pairs.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("a"), F.col("src").alias("b"), F.col("n").alias("n_ba"), F.col("total").alias("sum_ba"))
    return ab.join(ba, ["a", "b"])


def linked_groups(edges: DataFrame) -> DataFrame:
    """``account_id, group_id, group_accounts, group_transfers, received`` for every account of
    ``edges``: accounts linked by a chain of transfers in any direction form a group, named
    after its smallest account.

    Every transfer has one sender, so the senders' counts add up to those of the group.  One
    group can hold most accounts; its rows are split over tasks when they meet its totals.
    """
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("account_id"), F.lit(1).alias("sent"), F.lit(0).alias("received")),
        F.struct(F.col("dst").alias("account_id"), F.lit(0).alias("sent"), F.lit(1).alias("received")))).alias("e"))
    accounts = ends.groupBy("e.account_id").agg(F.sum("e.sent").alias("sent"), F.sum("e.received").alias("received"))
    groups = connected_components(edges, "src", "dst")
    members = stored_by_size(accounts.join(groups, F.col("account_id") == F.col("node"))
                             .select("account_id", F.col("component").alias("group_id"), "sent", "received"))
    totals = members.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_accounts"), F.sum("sent").alias("group_transfers"))
    return lookup(members, totals, ["group_id"]).select(
        "account_id", "group_id", "group_accounts", "group_transfers", "received")
