"""Readers for the bank's Parquet tables.

Each table lives at ``<data_dir>/<name>.parquet``.  Reading through the native Parquet
source keeps filters and column pruning at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_dir

TABLES = ("bank_tx", "tx_feed_lines", "tx_json_lines", "transfers", "corpus_lines",
          "glossary_lines", "letter_codes", "people")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read any Parquet file or folder."""
    return spark.read.parquet(path)


def spread(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Spread ``df`` over the cluster's default parallelism when its scan has fewer
    partitions, so CPU-heavy per-row work (tokenizing, parsing) is not left to a few
    tasks.  Large inputs already have many partitions and are returned unchanged.
    Rows are spread by a hash of ``keys`` (no sort), or round-robin without keys.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)


def stored_by_size(df: DataFrame, *near: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back, for inputs that an
    iterative algorithm scans again and again.

    Rows are rebalanced by bytes before the write, so the number of partitions follows the
    size of the data, neither a session's shuffle setting nor the number of cores.  Rows with
    equal values of the columns ``near`` come to lie in one partition, or in few if they are many.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "sized")
    df.hint("rebalance", *near).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
