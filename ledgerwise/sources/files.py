"""File sources and sinks: text folders, catalog tables, ranges, JDBC."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_root


def scan_text(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """One row per line of every text file under ``path`` (``line``, terminator removed).

    The separator is fixed so a carriage return inside a line stays part of it.
    """
    return (spark.read.option("lineSep", line_sep).option("recursiveFileLookup", "true").text(path)
                 .select(F.col("value").alias("line")))


def write_text_per_key(df: DataFrame, key: str, order: list[str], line_col: str, path: str) -> None:
    """Write one UTF-8 text file per ``key`` value (a ``key=value`` folder each), lines in
    ``order``.  Rows of one key go to one task, so each folder holds a single file."""
    (df.repartition(key).sortWithinPartitions(key, *order)
       .select(key, line_col).write.mode("overwrite").partitionBy(key)
       .option("lineSep", "\n").text(path))


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def save_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
               path: str | None = None) -> DataFrame:
    """Store ``df`` as a named catalog table and read it back by name.

    The table's files live at ``path`` (default: ``tables/<name>`` under the shared work
    folder), and a rerun overwrites them, so the table never holds two runs' rows.
    """
    location = path or os.path.join(work_root(df.sparkSession), "tables", name)
    writer = df.write.mode("overwrite").format("parquet").option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def integer_range(spark: SparkSession, n: int, num_partitions: int | None = None) -> DataFrame:
    """The integers 1..n as a distributed table ``value`` (generated inside the tasks)."""
    return spark.range(1, n + 1, 1, num_partitions).select(F.col("id").alias("value"))


def from_records(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Local records as a distributed table (for small lookup data only)."""
    return spark.createDataFrame(rows, schema)


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
              num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a database table in ``num_partitions`` parallel range queries on ``partition_column``."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties or {})
