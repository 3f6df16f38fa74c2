"""Distributed dense row numbers over a global order.

``row_number()`` over an un-partitioned window moves every row into one task.  For
orders over unbounded inputs we instead sort with range partitioning, number rows inside
each partition, and add each partition's offset, computed from one count per partition
(a table with as many rows as there are partitions).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_no") -> DataFrame:
    """``df`` plus a 1-based ``name`` column numbering rows in ``order`` (ties must be broken
    by ``order`` itself so that the numbering is deterministic)."""
    numbered = (df.orderBy(*order)
                  .withColumn("_id", F.monotonically_increasing_id())
                  .withColumn("_part", F.shiftright(F.col("_id"), 33))
                  .withColumn("_idx", F.col("_id").bitwiseAND(F.lit(_LOW_BITS)))
                  .persist(StorageLevel.MEMORY_AND_DISK))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_idx") + 1).cast("int"))
            .drop("_id", "_part", "_idx", "_offset"))
