"""Suspicious postings gathered from several tests into one list for investigators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import exact, exceeds_exact_mean
from ..sources.tables import stored_by_size
from .clustering import in_outer_cluster
from .graph import degree_table, edges_of, vertices_of
from .joins import lookup


def debit_means_by_batch(postings: DataFrame) -> DataFrame:
    """``account_id, batch_no, total, n``: sum and number of the account's debits up to and
    including each batch in which it has a debit.

    One pass for all batches: debits are summed for each account and batch first, and the sums
    are added up along the batches, so a busy account is one row for each batch.
    """
    up_to = (Window.partitionBy("account_id").orderBy("batch_no")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sums = (postings.where("amount < 0").groupBy("account_id", "batch_no")
            .agg(F.sum(exact("amount")).alias("total"), F.count(F.lit(1)).alias("n")))
    return sums.select("account_id", "batch_no", F.sum("total").over(up_to).alias("total"),
                       F.sum("n").over(up_to).alias("n"))


def suspicious_postings(postings: DataFrame, centers: list[float], percent: int = 133) -> DataFrame:
    """``tx_id, account_id, amount, by_mean, by_cluster`` of postings that a test flags.

    ``by_mean``: a debit above ``percent`` hundredths of the mean of its account's debits up to
    its own batch.  ``by_cluster``: an amount whose nearest centre is the lowest or the highest
    of ``centers``.  Rows without an amount are never flagged.
    """
    tested = lookup(postings, debit_means_by_batch(postings), ["account_id", "batch_no"], "left")
    by_mean = F.coalesce((F.col("amount") < 0) & exceeds_exact_mean("amount", "total", "n", percent), F.lit(False))
    by_cluster = F.coalesce(in_outer_cluster("amount", centers), F.lit(False))
    return (tested.select("tx_id", "account_id", "amount", by_mean.alias("by_mean"), by_cluster.alias("by_cluster"))
            .where("by_mean or by_cluster"))


def fraud_cases(postings: DataFrame, transfers: DataFrame, centers: list[float], percent: int = 133) -> DataFrame:
    """Suspicious postings with the number of flags of their account (``account_flags``) and the
    distinct transfers it received and sent (0 if none)."""
    flagged = stored_by_size(suspicious_postings(postings, centers, percent))
    edges = edges_of(transfers)
    moved = degree_table(vertices_of(edges), edges).select(
        "account_id", F.col("in_degree").alias("received"), F.col("out_degree").alias("sent"))
    accounts = (flagged.groupBy("account_id").agg(F.count(F.lit(1)).alias("account_flags"))
                .join(moved, "account_id", "left"))
    return lookup(flagged, accounts, ["account_id"]).select(
        "tx_id", "account_id", "amount", "by_mean", "by_cluster", "account_flags",
        F.coalesce("received", F.lit(0)).cast("bigint").alias("received"),
        F.coalesce("sent", F.lit(0)).cast("bigint").alias("sent"))
