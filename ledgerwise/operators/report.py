"""The transaction-lines report: count, top credits, top debits and long descriptions.

Two equivalent forms are provided, one written in SQL over a named view and one with
the DataFrame API; both number the long-description rows with a distributed row number,
since that section is not bounded in size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from .ledger import register_trimmed_length, top_by_amount
from .ranking import global_row_number

REPORT_COLUMNS = ("section", "rank", "line_id", "date", "desc", "amount", "n")
ROW_COLUMNS = ("line_id", "date", "desc", "amount")


def _long_section(long_rows: DataFrame, key: str) -> DataFrame:
    numbered = global_row_number(long_rows, [F.col("len").desc(), F.col(key).asc()], "rank")
    return numbered.select(F.lit("long_desc").alias("section"), "rank", *ROW_COLUMNS,
                           F.lit(None).cast("bigint").alias("n"))


def line_report_sql(valid: DataFrame, k: int = 10, min_len: int = 100, key: str = "line_id",
                    view: str | None = None) -> DataFrame:
    """The report from SQL over ``valid`` registered as a named view."""
    spark = valid.sparkSession
    view = view or f"tx_lines_{uuid.uuid4().hex[:8]}"
    valid.createOrReplaceTempView(view)
    fn = register_trimmed_length(spark)
    head = spark.sql(f"""
        SELECT 'count' AS section, CAST(NULL AS INT) AS rank, CAST(NULL AS BIGINT) AS {key},
               CAST(NULL AS STRING) AS date, CAST(NULL AS STRING) AS `desc`,
               CAST(NULL AS DOUBLE) AS amount, count(*) AS n
        FROM {view}
        UNION ALL
        SELECT 'top_credit', rank, {key}, date, `desc`, amount, CAST(NULL AS BIGINT) FROM (
          SELECT *, row_number() OVER (ORDER BY amount DESC, {key}) AS rank FROM {view} WHERE amount > 0)
        WHERE rank <= {int(k)}
        UNION ALL
        SELECT 'top_debit', rank, {key}, date, `desc`, amount, CAST(NULL AS BIGINT) FROM (
          SELECT *, row_number() OVER (ORDER BY amount ASC, {key}) AS rank FROM {view} WHERE amount < 0)
        WHERE rank <= {int(k)}""")
    long_rows = spark.sql(
        f"SELECT {key}, date, `desc`, amount, {fn}(`desc`) AS len FROM {view} WHERE {fn}(`desc`) >= {int(min_len)}")
    return head.unionByName(_long_section(long_rows, key))


def line_report_dsl(valid: DataFrame, k: int = 10, min_len: int = 100, key: str = "line_id") -> DataFrame:
    """The same report with the DataFrame API."""
    none = {c: F.lit(None).cast(t) for c, t in
            (("rank", "int"), (key, "bigint"), ("date", "string"), ("desc", "string"),
             ("amount", "double"), ("n", "bigint"))}
    count = valid.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("count").alias("section"), none["rank"].alias("rank"), none[key].alias(key),
        none["date"].alias("date"), none["desc"].alias("desc"), none["amount"].alias("amount"), "n")
    parts = [count]
    for side, section in (("credit", "top_credit"), ("debit", "top_debit")):
        top = top_by_amount(valid, side, k, columns=ROW_COLUMNS, key=key)
        parts.append(top.select(F.lit(section).alias("section"), "rank", *ROW_COLUMNS, none["n"].alias("n")))
    long_rows = (valid.withColumn("len", F.char_length(strip_ws("desc")))
                      .where(F.col("len") >= min_len))
    parts.append(_long_section(long_rows, key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
