"""Ledger operators: deduplication, sign filters, daily/monthly totals and balances,
top-k, statistics and the cached report.

Scale notes
-----------
* ``first_copies`` is the only wide step shared by every ledger job: one shuffle on
  ``tx_id`` (never skewed: a transaction has at most a handful of copies).  Column
  pruning reaches through the window, so a job needing two columns shuffles two columns.
  ``row_number() == 1`` is planned as a group limit, so each task keeps one copy per
  key before the exchange.
* Aggregations run with map-side partial aggregation, so a hot account (a tenth of the
  rows) is combined inside each task before the shuffle.
* Global running balances use an un-partitioned window, but only after aggregation to
  one row per day or month: the window input is bounded by the calendar, not the data.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import month_of, parse_day, round_half_up, safe_mean, side_of
from ..functions.text import strip_ws
from ..session import ensure_checkpoint_dir

COPY_ORDER = ("batch_no", "arrived_at")


def first_copies(tx: DataFrame, key: str | Column = "tx_id", order=COPY_ORDER) -> DataFrame:
    """One row per ``key``: the copy with the smallest batch_no, then earliest arrival."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc() for c in order])
    return (tx.withColumn("_copy_no", F.row_number().over(w))
              .where(F.col("_copy_no") == 1)
              .drop("_copy_no"))


def with_day(ledger: DataFrame, date_col: str = "date") -> DataFrame:
    """Adds ``day`` (parsed ISO date, null when unparseable)."""
    return ledger.withColumn("day", parse_day(date_col))


def booked(ledger: DataFrame) -> DataFrame:
    """Ledger rows with a parseable day and a non-null amount."""
    return (with_day(ledger)
            .where(F.col("day").isNotNull() & F.col("amount").isNotNull()))


def filter_by_sign(ledger: DataFrame, side: str | None = None) -> DataFrame:
    """``tx_id, side, amount`` for credits (amount > 0) and debits (amount < 0)."""
    out = (ledger.select("tx_id", side_of("amount").alias("side"), "amount")
                 .where(F.col("side").isNotNull()))
    if side is not None:
        out = out.where(F.col("side") == side)
    return out


def project_month(ledger: DataFrame) -> DataFrame:
    """``tx_id, month, amount`` for rows with a parseable booking date."""
    return (with_day(ledger).where(F.col("day").isNotNull())
            .select("tx_id", month_of("day").alias("month"), "amount"))


def daily_totals(ledger: DataFrame) -> DataFrame:
    """``day, amount, n``: net amount and row count per booking day."""
    return (booked(ledger).groupBy("day")
            .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n")))


def monthly_totals(ledger: DataFrame) -> DataFrame:
    """``month, amount, n``: net amount and row count per booking month."""
    return (booked(ledger).groupBy(month_of("day").alias("month"))
            .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n")))


def running_total(totals: DataFrame, order_col: str, value_col: str = "amount",
                  out_col: str = "balance", keys: list[str] | None = None) -> DataFrame:
    """Cumulative sum of ``value_col`` in ``order_col`` order, from zero.

    ``totals`` must already hold one row per (keys, order_col); without keys the window
    runs in one task, which is fine because its input is one row per period.
    """
    w = Window.orderBy(order_col) if not keys else Window.partitionBy(*keys).orderBy(order_col)
    w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return totals.withColumn(out_col, F.sum(value_col).over(w))


def daily_balance(ledger: DataFrame) -> DataFrame:
    """``day, balance``: the whole bank's balance at the end of each booking day."""
    return running_total(daily_totals(ledger), "day").select("day", "balance")


def monthly_balance(ledger: DataFrame) -> DataFrame:
    """``month, balance``: balance at the end of each booking month."""
    return running_total(monthly_totals(ledger), "month").select("month", "balance")


def downsample_series(series: DataFrame, order_col: str, step: int = 10) -> DataFrame:
    """Rows 1, 1+step, 1+2*step, ... of a series in ``order_col`` order, with ``row_no``."""
    w = Window.orderBy(order_col)
    numbered = series.withColumn("row_no", F.row_number().over(w).cast("bigint"))
    return numbered.where((F.col("row_no") - 1) % step == 0)


def daily_top_debits(ledger: DataFrame, n: int = 3) -> DataFrame:
    """``day, rank, tx_id, amount``: per day the n most negative whole-unit debits.

    Amounts are rounded half-up *before* the sign test, so -0.50 drops out.  The rank
    bound is a literal, which lets Spark keep only n rows per day in each task before
    the shuffle.
    """
    rounded = (booked(ledger)
               .select("day", "tx_id", round_half_up("amount").alias("amount"))
               .where(F.col("amount") < 0))
    w = Window.partitionBy("day").orderBy(F.col("amount").asc(), F.col("tx_id").asc())
    return (rounded.withColumn("rank", F.row_number().over(w))
                   .where(F.col("rank") <= n)
                   .select("day", "rank", "tx_id", "amount"))


def top_by_amount(ledger: DataFrame, side: str, k: int = 10,
                  columns=("tx_id", "date", "desc", "amount"), key: str = "tx_id") -> DataFrame:
    """``rank`` plus ``columns`` of the k largest credits or most negative debits.

    Ties go to the smaller key.  ``orderBy().limit()`` plans as a per-task top-k followed
    by a final merge of k rows per task: no full sort.
    """
    if side == "credit":
        rows, order = ledger.where(F.col("amount") > 0), [F.col("amount").desc(), F.col(key).asc()]
    elif side == "debit":
        rows, order = ledger.where(F.col("amount") < 0), [F.col("amount").asc(), F.col(key).asc()]
    else:
        raise ValueError("side must be 'credit' or 'debit'")
    top = rows.select(*columns).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *columns)


def global_stats(ledger: DataFrame, col: str = "amount") -> DataFrame:
    """``n_rows, n, total, lo, hi`` over the whole table."""
    return ledger.agg(F.count(F.lit(1)).alias("n_rows"), F.count(col).alias("n"),
                      F.sum(col).alias("total"), F.min(col).alias("lo"), F.max(col).alias("hi"))


def debit_partials(ledger: DataFrame, keys: list[str]) -> DataFrame:
    """Per-group partial count and sum of debits (amount < 0); groups without debits get 0."""
    is_debit = F.col("amount") < 0
    return (ledger.groupBy(*keys)
            .agg(F.count(F.when(is_debit, F.lit(1))).alias("n"),
                 F.coalesce(F.sum(F.when(is_debit, F.col("amount"))), F.lit(0.0)).alias("total")))


def merge_stats(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Merge (n, total) partials into ``keys, n, total, mean`` (mean 0 when n is 0)."""
    merged = (partials.groupBy(*keys)
              .agg(F.sum("n").cast("bigint").alias("n"),
                   F.coalesce(F.sum("total"), F.lit(0.0)).alias("total")))
    return merged.withColumn("mean", safe_mean("total", "n"))


def account_stats(ledger: DataFrame) -> DataFrame:
    """``account_id, n, total, mean`` of debits, merged from per-batch partials."""
    return merge_stats(debit_partials(ledger, ["account_id", "batch_no"]), ["account_id"])


def account_daily_balance(ledger: DataFrame) -> DataFrame:
    """``account_id, day, amount, balance`` for each day an account posted.

    Aggregating to (account, day) first bounds the per-account window by the calendar,
    so the hot account costs no more than any other in the window step.
    """
    per_day = booked(ledger).groupBy("account_id", "day").agg(F.sum("amount").alias("amount"))
    return running_total(per_day, "day", keys=["account_id"]).select(
        "account_id", "day", "amount", "balance")


def account_monthly_totals(ledger: DataFrame) -> DataFrame:
    """``account_id, month, n, credits, debits, net`` per booking month."""
    b = booked(ledger)
    out = (b.groupBy("account_id", month_of("day").alias("month"))
           .agg(F.count(F.lit(1)).alias("n"),
                F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0.0)).alias("credits"),
                F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))), F.lit(0.0)).alias("debits")))
    return out.withColumn("net", F.col("credits") + F.col("debits"))


TRIMMED_LENGTH_FN = "trimmed_length"


def register_trimmed_length(spark) -> str:
    """SQL function: code-point length after stripping leading/trailing white space."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {TRIMMED_LENGTH_FN}(s STRING) RETURNS INT "
        r"RETURN char_length(regexp_replace(s, '^\\s+|\\s+\\z', ''))")
    return TRIMMED_LENGTH_FN


def long_descriptions(ledger: DataFrame, min_len: int = 100, key: str = "tx_id") -> DataFrame:
    """``key, desc, len`` of rows whose trimmed description has at least ``min_len``
    characters, longest first, through a registered SQL function used in SELECT, WHERE
    and ORDER BY."""
    spark = ledger.sparkSession
    fn = register_trimmed_length(spark)
    view = f"ledger_{uuid.uuid4().hex[:8]}"
    ledger.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT {key}, `desc`, {fn}(`desc`) AS len FROM {view} "
        f"WHERE {fn}(`desc`) >= {int(min_len)} ORDER BY len DESC, {key}")


def long_descriptions_dsl(ledger: DataFrame, min_len: int = 100, key: str = "tx_id") -> DataFrame:
    """The DataFrame form of :func:`long_descriptions` (same rows)."""
    length = F.char_length(strip_ws("desc")).cast("int")
    return (ledger.select(key, "desc", length.alias("len"))
            .where(F.col("len") >= min_len).orderBy(F.col("len").desc(), F.col(key)))


REPORT_SCHEMA = "section string, rank int, tx_id bigint, amount double, n bigint"


def cached_ledger_report(ledger: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
                         k: int = 10) -> DataFrame:
    """Count, top-k credits and top-k debits from one persisted ledger.

    The ledger is persisted at ``level``, the three small results are materialised into
    a checkpoint (at most 2k+1 rows), and the ledger is released before returning.
    """
    ensure_checkpoint_dir(ledger.sparkSession)
    cached = ledger.persist(level)
    try:
        count = cached.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("count").alias("section"), F.lit(None).cast("int").alias("rank"),
            F.lit(None).cast("bigint").alias("tx_id"), F.lit(None).cast("double").alias("amount"),
            F.col("n"))
        parts = [count]
        for side, section in (("credit", "top_credit"), ("debit", "top_debit")):
            top = top_by_amount(cached, side, k, columns=("tx_id", "amount"))
            parts.append(top.select(F.lit(section).alias("section"), "rank", "tx_id", "amount",
                                    F.lit(None).cast("bigint").alias("n")))
        report = parts[0].unionByName(parts[1]).unionByName(parts[2])
        return report.checkpoint(eager=True)
    finally:
        cached.unpersist()


def balance_turns_negative(balances: DataFrame) -> DataFrame:
    """Days on which an account's running balance goes below zero from zero or above
    (or starts below zero on its first day): ``account_id, day, previous, balance``.

    The per-account window runs over one row per (account, day), bounded by the calendar.
    """
    w = Window.partitionBy("account_id").orderBy("day")
    prior = balances.withColumn("previous", F.lag("balance").over(w))
    return (prior.where((F.col("balance") < 0) & (F.coalesce(F.col("previous"), F.lit(0.0)) >= 0))
                 .select("account_id", "day", "previous", "balance"))
