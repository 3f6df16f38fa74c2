"""Ingest jobs: transaction lines (CSV and JSON) with quarantine, ledger reports, the
catalog ledger table and the batch-by-batch ledger merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...operators import upsert as U
from ...operators.ledger import first_copies
from ...operators.report import line_report_dsl, line_report_sql
from ...functions.money import parse_day
from ...session import new_work_dir
from ...sources import json_lines
from ...sources.files import integer_range, save_table, scan_text
from ...sources.tables import read_table, stored_by_size


def scan_json_lines(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """JSON-lines transactions that fit the declared schema; the rest are quarantined."""
    lines = read_table(spark, data_dir, "tx_json_lines")
    return json_lines.scan_json_lines(lines, quarantine_dir or new_work_dir(spark, "json-quarantine"))


def ledger_json_report(spark: SparkSession, data_dir: str, dsl: bool = False) -> DataFrame:
    """The same report over the fitting JSON lines."""
    valid = stored_by_size(scan_json_lines(spark, data_dir))
    return line_report_dsl(valid) if dsl else line_report_sql(valid, view="tx_json_lines_valid")


def save_ledger_table(spark: SparkSession, data_dir: str, name: str = "posted_ledger") -> DataFrame:
    """The cleaned ledger stored as a catalog table (overwritten on rerun) and read back."""
    ledger = first_copies(read_table(spark, data_dir, "bank_tx"))
    cleaned = ledger.select("tx_id", "account_id", "ts", parse_day("date").alias("day"), "desc", "amount",
                            "batch_no")
    return save_table(cleaned, name)


def ledger_upsert_by_batch(spark: SparkSession, data_dir: str, ledger_dir: str | None = None,
                           stop_after: int | None = None) -> DataFrame:
    """Merge the weekly batches into a ledger keyed by tx_id, resuming where it stopped."""
    tx = read_table(spark, data_dir, "bank_tx")
    target = ledger_dir or new_work_dir(spark, "ledger-upsert")
    U.upsert_batches(tx, target, stop_after=stop_after)
    return U.read_ledger(tx, target)


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A folder of text files as one row per line."""
    return scan_text(spark, path)


def range_stats(spark: SparkSession, n: int) -> DataFrame:
    """Count, sum, minimum and maximum of the integers 1..n generated as a distributed table."""
    values = integer_range(spark, n)
    return values.agg(F.count(F.lit(1)).alias("n"),
                      F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("total"),
                      F.min("value").alias("lo"), F.max("value").alias("hi"))
