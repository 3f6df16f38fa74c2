"""Ledger jobs over ``bank_tx``.

The posted ledger is ``bank_tx`` reduced to the first copy of each transaction (smallest
``batch_no``, then earliest ``arrived_at``); copies come from double postings and
redeliveries.  Booking days are parsed from the ``date`` text as ``yyyy-MM-dd``; rows
whose date does not parse are kept out of day and month results.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions.money import month_of, parse_day
from ...operators import balances as B
from ...operators import ledger as L
from ...operators import statements as S
from ...operators.merchants import merchant_months
from ...sources.tables import read_table


def posted_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """``bank_tx`` with one row per tx_id (its first copy)."""
    return L.first_copies(read_table(spark, data_dir, "bank_tx"))


def filter_by_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits and debits of the posted ledger, labelled by side."""
    return L.filter_by_sign(posted_ledger(spark, data_dir))


def project_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posted transaction's booking month and amount."""
    return L.project_month(posted_ledger(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net amount and row count per booking day."""
    return L.daily_totals(posted_ledger(spark, data_dir))


def daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank-wide running balance at the end of each booking day."""
    return L.daily_balance(posted_ledger(spark, data_dir))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net amount and row count per booking month."""
    return L.monthly_totals(posted_ledger(spark, data_dir))


def monthly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running balance at the end of each booking month."""
    return L.monthly_balance(posted_ledger(spark, data_dir))


def daily_top_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most negative whole-unit debits of each booking day."""
    return L.daily_top_debits(posted_ledger(spark, data_dir), 3)


def downsample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tenth day of the daily balance series, for charting."""
    series = L.daily_balance(posted_ledger(spark, data_dir))
    return L.downsample_series(series, "day", 10).select("row_no", "day", "balance")


def top_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest credits."""
    return L.top_by_amount(posted_ledger(spark, data_dir), "credit", 10)


def top_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most negative debits."""
    return L.top_by_amount(posted_ledger(spark, data_dir), "debit", 10)


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, non-null count, sum, minimum and maximum of posted amounts."""
    return L.global_stats(posted_ledger(spark, data_dir))


def long_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose trimmed description reaches 100 characters, longest first."""
    return L.long_descriptions(posted_ledger(spark, data_dir).select("tx_id", "desc"), 100)


def account_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account debit count, sum and mean merged from per-batch partials."""
    return L.account_stats(posted_ledger(spark, data_dir))


def account_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's running balance at the end of every day it posted."""
    return L.account_daily_balance(posted_ledger(spark, data_dir))


def account_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits, debits and net per account and booking month."""
    return L.account_monthly_totals(posted_ledger(spark, data_dir))


def cached_ledger_report(spark: SparkSession, data_dir: str,
                         level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Count, top credits and top debits computed from one persisted ledger."""
    return L.cached_ledger_report(posted_ledger(spark, data_dir).select("tx_id", "amount"), level)


def approx_active_accounts(spark: SparkSession, data_dir: str, log2_bins: int = 14) -> DataFrame:
    """Approximate distinct posting accounts per booking month (HyperLogLog).

    Repeated rows cannot change a distinct count, so no deduplication shuffle is needed;
    the sketch is merged map-side, so only one small sketch per month and task moves.
    """
    tx = read_table(spark, data_dir, "bank_tx")
    day = parse_day("date")
    return (tx.where(day.isNotNull())
              .groupBy(month_of(day).alias("month"))
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg("account_id", log2_bins)).alias("accounts")))


def account_balance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which an account's running balance turns negative."""
    return L.balance_turns_negative(L.account_daily_balance(posted_ledger(spark, data_dir)))


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statement of every account, with the balance after each posting."""
    return S.account_statements(posted_ledger(spark, data_dir))


def account_average_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, lowest and last daily balance of every account per month."""
    return B.average_balances(posted_ledger(spark, data_dir))


def month_end_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end balances that postings changed after they were first reported."""
    return B.restated_month_ends(posted_ledger(spark, data_dir))


def merchant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card purchases, refunds and customers of every merchant per month."""
    return merchant_months(posted_ledger(spark, data_dir))
