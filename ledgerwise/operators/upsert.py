"""Merge weekly arrival batches into a ledger keyed by transaction number.

The ledger is a Parquet folder partitioned by ``first_batch``.  Merging batch b writes
the tx_ids of b not present in any earlier partition into partition ``first_batch=b``
with dynamic partition overwrite, then records b as merged.  Because a batch only ever
replaces its own partition and only reads earlier ones, rerunning a batch changes
nothing, and a job stopped at any point resumes at the batch after the last recorded one.

Scale note: transaction numbers are spread over all batches, so a batch merged alone
(:func:`merge_batch`) is compared with the tx_id column of the whole ledger before it.  A run
over many batches compares them all at once (:func:`new_rows`), however many there are, stages
what each one adds by batch number and then inserts batch after batch.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from .ledger import first_copies

LEDGER_COLUMNS = ("tx_id", "account_id", "ts", "date", "desc", "amount")


def _rows_dir(ledger_dir: str) -> str:
    return os.path.join(ledger_dir, "rows")


def _progress_dir(ledger_dir: str) -> str:
    return os.path.join(ledger_dir, "progress")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def last_merged_batch(spark: SparkSession, ledger_dir: str):
    """The highest batch recorded as merged, or None for a new ledger."""
    progress = _read_or_none(spark, _progress_dir(ledger_dir))
    if progress is None:
        return None
    return progress.agg(F.max("batch_no")).first()[0]


def merge_batch(tx: DataFrame, batch_no: int, ledger_dir: str) -> None:
    """Insert the tx_ids of one batch that the ledger does not hold yet."""
    spark = tx.sparkSession
    batch = first_copies(tx.where(F.col("batch_no") == batch_no))
    rows = _read_or_none(spark, _rows_dir(ledger_dir))
    if rows is not None:
        known = rows.where(F.col("first_batch") < batch_no).select("tx_id")
        batch = batch.join(known, "tx_id", "left_anti")
    _insert(batch, batch_no, ledger_dir)


def _insert(batch: DataFrame, batch_no: int, ledger_dir: str) -> None:
    """Write new ledger rows as the partition of their batch and record the batch as merged."""
    spark = batch.sparkSession
    (batch.select(*LEDGER_COLUMNS, F.lit(batch_no).cast("bigint").alias("first_batch"))
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("first_batch").parquet(_rows_dir(ledger_dir)))
    (spark.createDataFrame([(int(batch_no),)], "batch_no long")
          .withColumn("merged_at", F.current_timestamp())
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("batch_no").parquet(_progress_dir(ledger_dir)))


def new_rows(tx: DataFrame, ledger_dir: str, done: int | None) -> DataFrame:
    """Rows of ``tx`` that merging its batches in ascending order adds to the ledger, merged up to ``done``.

    One pass finds the first copy of each tx_id among all batches and leaves out those that the
    ledger holds.  Rows without a tx_id match no others: each batch adds one, if it has any.
    """
    unnumbered = F.when(F.col("tx_id").isNull(), F.col("batch_no"))
    first = first_copies(tx, F.struct("tx_id", unnumbered))
    if done is None:
        return first
    known = tx.sparkSession.read.parquet(_rows_dir(ledger_dir)).where(F.col("first_batch") <= done)
    return first.join(known.select("tx_id"), "tx_id", "left_anti").select(*tx.columns)


def staged_by_batch(tx: DataFrame) -> DataFrame:
    """``tx`` written once with a folder for each batch, balanced by size, and read from there."""
    path = new_work_dir(tx.sparkSession, "staged-batches")
    tx.hint("rebalance", F.col("batch_no")).write.partitionBy("batch_no").parquet(path)
    return tx.sparkSession.read.schema(tx.schema).parquet(path)


def upsert_batches(tx: DataFrame, ledger_dir: str, stop_after: int | None = None) -> int | None:
    """Merge every batch after the last merged one, in ascending order.

    ``stop_after`` stops once that batch is merged (to interrupt a run on purpose).
    Returns the last merged batch.
    """
    done = last_merged_batch(tx.sparkSession, ledger_dir)
    if done is not None:
        tx = tx.where(F.col("batch_no") > done)
    added = staged_by_batch(new_rows(tx, ledger_dir, done))
    for (b,) in tx.select("batch_no").distinct().orderBy("batch_no").collect():
        _insert(added.where(F.col("batch_no") == b), b, ledger_dir)
        done = b
        if stop_after is not None and b >= stop_after:
            break
    return done


def read_ledger(tx: DataFrame, ledger_dir: str) -> DataFrame:
    """The merged ledger with ``first_batch`` and ``copies`` (rows of ``tx`` per tx_id)."""
    spark = tx.sparkSession
    rows = spark.read.parquet(_rows_dir(ledger_dir))
    copies = tx.groupBy("tx_id").agg(F.count(F.lit(1)).alias("copies"))
    first_batch = F.col("first_batch").cast("bigint").alias("first_batch")  # a folder name is read as int
    return rows.join(copies, "tx_id").select(*LEDGER_COLUMNS, first_batch, "copies")
