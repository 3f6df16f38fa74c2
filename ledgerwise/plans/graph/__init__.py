"""Transfer-graph jobs over ``transfers`` (src -> dst with an amount)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...operators import graph as G
from ...operators import sets as S
from ...operators.rings import three_account_rings
from ...operators.udfs import fold_aggregate as fold
from ...session import new_work_dir
from ...sources.tables import read_table, stored_by_size

MIN_AMOUNT = 100.0


def _transfers(spark, data_dir):
    return read_table(spark, data_dir, "transfers")


def scan_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge list: distinct (src, dst, amount) records."""
    return G.edges_of(_transfers(spark, data_dir))


def build_graph(spark: SparkSession, data_dir: str, edge_dir: str | None = None) -> DataFrame:
    """Vertices with their edge counts; the edge list is written as its own table."""
    vertices, _ = G.build_graph(_transfers(spark, data_dir), edge_dir or new_work_dir(spark, "edges"))
    return vertices


def top_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five accounts receiving the most transfers."""
    return G.top_k(G.in_degrees(G.edges_of(_transfers(spark, data_dir))), "degree", 5)


def top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five accounts sending the most transfers."""
    return G.top_k(G.out_degrees(G.edges_of(_transfers(spark, data_dir))), "degree", 5)


def top_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five accounts with the most transfers sent plus received."""
    return G.top_k(G.total_degrees(G.edges_of(_transfers(spark, data_dir))), "degree", 5)


def pagerank(spark: SparkSession, data_dir: str, tol: float = 1e-4) -> DataFrame:
    """PageRank of every account, iterated to convergence."""
    edges = G.edges_of(_transfers(spark, data_dir))
    return G.pagerank(G.vertices_of(edges), edges, tol=tol)


def filtered_graph_rankings(spark: SparkSession, data_dir: str, min_amount: float = MIN_AMOUNT) -> DataFrame:
    """Degrees and PageRank of every account counting only transfers over ``min_amount``."""
    edges = G.edges_of(_transfers(spark, data_dir))
    vertices = G.vertices_of(edges)
    return G.graph_rankings(vertices, edges.where(F.col("amount") > min_amount))


def threshold_subgraph(spark: SparkSession, data_dir: str, min_amount: float = 990.0,
                       vertex_dir: str | None = None) -> DataFrame:
    """Edges over ``min_amount`` with string ids; touched accounts are written as a vertex list."""
    edges, vertices = G.threshold_subgraph(_transfers(spark, data_dir), min_amount)
    vertices.write.mode("overwrite").parquet(vertex_dir or new_work_dir(spark, "viewer-vertices"))
    return edges


def transfer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct transfers and the largest one."""
    return G.transfer_summary(G.edges_of(_transfers(spark, data_dir)))


def transfer_graph_report(spark: SparkSession, data_dir: str, min_amount: float = MIN_AMOUNT) -> DataFrame:
    """Top five accounts by in-, out- and total degree and PageRank, for all transfers and
    for transfers over ``min_amount`` (same vertices).

    The graph and each graph's rankings are stored, since every measure reads them again."""
    edges = stored_by_size(G.edges_of(_transfers(spark, data_dir)))
    vertices = stored_by_size(G.vertices_of(edges))
    parts = []
    for graph, kept in (("all", edges), ("over_100", edges.where(F.col("amount") > min_amount))):
        table = stored_by_size(G.graph_rankings(vertices, kept))
        for measure, col in (("in", "in_degree"), ("out", "out_degree"), ("degree", "degree"),
                             ("pagerank", "rank")):
            top = G.top_k(table.select("account_id", F.col(col).cast("double").alias("value")), "value", 5)
            parts.append(top.select(F.lit(graph).alias("graph"), F.lit(measure).alias("measure"),
                                    "rank", "account_id", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sending and every receiving account number, duplicates kept."""
    t = _transfers(spark, data_dir)
    return S.union_all(t.select(F.col("src").alias("account_id")), t.select(F.col("dst").alias("account_id")))


def intersect_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that both send and receive, each once."""
    t = _transfers(spark, data_dir)
    return S.intersect_distinct(t.select(F.col("src").alias("account_id")),
                                t.select(F.col("dst").alias("account_id")))


def subtract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender entries whose account never receives, repeats kept."""
    t = _transfers(spark, data_dir)
    return S.subtract_rows(t.select(F.col("src").alias("account_id")),
                           t.select(F.col("dst").alias("account_id")), "account_id")


def fold_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of transfer amounts through a user-defined two-phase aggregate."""
    return fold(_transfers(spark, data_dir), "amount", zero=lambda: 0.0,
                add=lambda acc, batch: acc + float(batch.sum()), merge=lambda a, b: a + b)


def transfer_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of accounts that send money to each other, with counts and sums each way."""
    return G.reciprocal_pairs(G.edges_of(_transfers(spark, data_dir)))


def large_transfer_groups(spark: SparkSession, data_dir: str, min_amount: float = 990.0) -> DataFrame:
    """Groups of accounts that transfers above ``min_amount`` link, directly or through others."""
    return G.linked_groups(G.edges_of(_transfers(spark, data_dir).where(F.col("amount") > min_amount)))


def transfer_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of three accounts in which each pays the next."""
    return three_account_rings(G.edges_of(_transfers(spark, data_dir)))
