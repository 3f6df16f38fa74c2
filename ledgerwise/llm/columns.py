"""Columns of tables whose names are not known beforehand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """The top-level column of this very name, dots and backquotes included."""
    return F.col("`" + name.replace("`", "``") + "`")


def unused_name(*tables: DataFrame) -> str:
    """A column name that none of ``tables`` has."""
    return "_".join(["new", *(c for table in tables for c in table.columns)]).replace(".", "_").replace("`", "_")
