"""User-defined functions callable from SQL and the DataFrame API.

Functions that SQL can express are registered as SQL functions
(``CREATE TEMPORARY FUNCTION ... RETURN <expr>``): Spark inlines them, so they run in
generated code like any built-in.  Python is used only where a job asks for a Python
function, and then as Arrow-batched pandas UDFs, never row by row.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEEN_LO, TEEN_HI = 13, 19


def register_name_length(spark: SparkSession, name: str = "name_length") -> str:
    """SQL function: number of code points of a string (nothing trimmed)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN char_length(s)")
    return name


def register_is_teen(spark: SparkSession, name: str = "is_teen") -> str:
    """SQL function: ``13 <= age <= 19`` (null for a null age)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(age INT) RETURNS BOOLEAN "
              f"RETURN age BETWEEN {TEEN_LO} AND {TEEN_HI}")
    return name


def call_registered(name: str, *cols) -> Column:
    """Call a registered function by name from the DataFrame API."""
    return F.call_function(name, *[F.col(c) if isinstance(c, str) else c for c in cols])


def _teen_indicator(age: pd.Series) -> pd.Series:
    out = pd.Series(["n"] * len(age), index=age.index, dtype=object)
    out[(age >= TEEN_LO) & (age <= TEEN_HI)] = "y"
    out[age.isna()] = None
    return out


def _is_teen(age: pd.Series) -> pd.Series:
    flag = ((age >= TEEN_LO) & (age <= TEEN_HI)).astype(object)
    flag[age.isna()] = None
    return flag


def teen_indicator_udf(age) -> Column:
    """'y' for ages 13-19, 'n' for other ages, null for a null age (pandas UDF)."""
    return F.pandas_udf(_teen_indicator, "string")(age)


def is_teen_udf(age) -> Column:
    """Boolean teen test for use as a predicate; null ages give null (pandas UDF)."""
    return F.pandas_udf(_is_teen, "boolean")(age)


def fold_aggregate(df: DataFrame, col: str, zero: Callable[[], float],
                   add: Callable[[float, pd.Series], float],
                   merge: Callable[[float, float], float]) -> DataFrame:
    """Two-phase user aggregate: ``n, total``.

    ``add`` folds one Arrow batch (a pandas Series) into a partition's accumulator, so
    each partition yields exactly one partial row; ``merge`` combines the partials, whose
    number is the partition count, not the row count.  With an associative, commutative
    ``merge`` the result does not depend on how rows are split.
    """
    def partials(batches):
        acc, n = zero(), 0
        for pdf in batches:
            acc = add(acc, pdf[col])
            n += len(pdf)
        yield pd.DataFrame({"n": [n], "acc": [float(acc)]})

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = zero()
        for value in pdf["acc"]:
            acc = merge(acc, value)
        return pd.DataFrame({"n": [int(pdf["n"].sum())], "total": [float(acc)]})

    parts = df.select(col).mapInPandas(partials, "n long, acc double")
    return parts.groupBy(F.lit(0).alias("_all")).applyInPandas(combine, "n long, total double")
