"""Bag and set operations between single-column DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union: every row of both inputs, duplicates kept (no shuffle)."""
    return a.unionByName(b)


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows present in both inputs, each once."""
    return a.intersect(b)


def subtract_rows(a: DataFrame, b: DataFrame, col: str) -> DataFrame:
    """Rows of ``a`` whose value never occurs in ``b``; other rows keep their repeats.

    ``[1,1,2,2] - [2] = [1,1]``: neither EXCEPT nor EXCEPT ALL.  A null-safe anti join
    against the distinct values of ``b``.
    """
    values = b.select(F.col(col).alias("_v")).distinct()
    return a.join(values, a[col].eqNullSafe(values["_v"]), "left_anti")
