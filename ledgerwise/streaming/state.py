"""Per-batch tables for ``foreachBatch`` jobs: state snapshots, sinks and progress.

Every table is a Parquet folder partitioned by a batch column.  A micro-batch writes
only its own partitions with dynamic partition overwrite, so re-running a batch after a
failure replaces exactly what it wrote before: sinks are idempotent and state is
versioned by batch.  The progress table lists processed batches; a restarted job reads
it to find the snapshot its next batch builds on.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class BatchTable:
    """A Parquet folder partitioned by ``part_col``, written one batch at a time."""

    def __init__(self, spark: SparkSession, path: str, part_col: str = "batch_no"):
        self.spark, self.path, self.part_col = spark, path, part_col

    def write(self, df: DataFrame, value=None) -> None:
        """Replace the partitions present in ``df`` (other partitions are untouched).

        With ``value`` (the one partition ``df`` belongs to, ``df`` without the partition
        column) the folder of that partition is overwritten directly.
        """
        if value is not None:
            df.write.mode("overwrite").parquet(self.folder(value))
            return
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(self.part_col).parquet(self.path))

    def stored(self, df: DataFrame, value) -> DataFrame:
        """``df`` written as the partition ``value`` and read back.

        What a stream's batch computed is then a table of the caller's session: it is computed
        once, and adaptive execution, which is off inside a stateful stream, fits the number
        of tasks that go over it to its size.
        """
        self.write(df, value)
        return self.read_batch(value, df.schema)

    def write_batches(self, df: DataFrame, values: list) -> None:
        """Write ``df`` whose partition values are ``values`` (direct when only one)."""
        if len(values) == 1:
            self.write(df.drop(self.part_col), values[0])
        elif values:
            self.write(df)

    def folder(self, value) -> str:
        return os.path.join(self.path, f"{self.part_col}={value}")

    def values(self) -> list:
        """Partition values present, ascending."""
        df = self.read()
        if df is None:
            return []
        return sorted(r[0] for r in df.select(self.part_col).distinct().collect())

    def read(self) -> DataFrame | None:
        try:
            df = self.spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return df.withColumn(self.part_col, F.col(self.part_col).cast("bigint"))

    def read_batch(self, batch, schema: StructType) -> DataFrame:
        """Rows of one partition (empty with ``schema`` when there are none).

        Reads the partition's folder directly, so no other partition is listed.
        """
        if batch is None:
            return self.spark.createDataFrame([], schema)
        data_fields = [f for f in schema.fields if f.name != self.part_col]
        try:
            df = self.spark.read.schema(StructType(data_fields)).parquet(self.folder(batch))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)
        if self.part_col in schema.fieldNames():
            df = df.withColumn(self.part_col, F.lit(batch).cast(schema[self.part_col].dataType))
        return df.select(*schema.fieldNames())


class Progress:
    """Which batches a job has fully processed.

    A job writes its state snapshot for a batch last, so the snapshots present are the
    processed batches; the list is read once when the job starts.
    """

    def __init__(self, state: BatchTable):
        self.done = state.values()

    def previous(self, batch):
        """The last processed batch before ``batch`` (None if there is none)."""
        earlier = [b for b in self.done if b < batch]
        return earlier[-1] if earlier else None

    def mark(self, batch) -> None:
        if batch not in self.done:
            self.done = sorted(self.done + [batch])


def batches_in(df: DataFrame, col: str = "batch_no") -> list:
    """Distinct batch numbers of a micro-batch, ascending (normally exactly one)."""
    return sorted(r[0] for r in df.select(col).distinct().collect())
