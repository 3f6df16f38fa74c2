"""Clustering jobs: k-means over posted transaction amounts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions.money import exact
from ...operators.cases import fraud_cases
from ...operators.graph import edges_of
from ...operators.ledger import first_copies
from ...session import new_work_dir
from ...sources.files import save_table
from ...sources.tables import stored_by_size, read_table

# A four-cluster model of amounts: high debits, everyday debits, credits, large credits.
FIXED_CENTERS = [-274.76, -21.98, 510.72, 1696.50]

# Probe amounts scored against a fitted model: -5000, -500, -50, -5, 5, 50, 500, 5000.
PROBES = [-5000.0, -500.0, -50.0, -5.0, 5.0, 50.0, 500.0, 5000.0]


def posted_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``tx_id, account_id, amount`` of the posted ledger, null amounts left out."""
    ledger = first_copies(read_table(spark, data_dir, "bank_tx").select(
        "tx_id", "account_id", "amount", "batch_no", "arrived_at"))
    return ledger.where(F.col("amount").isNotNull()).select("tx_id", "account_id", "amount")


def fraud_case_report(spark: SparkSession, data_dir: str, table: str = "fraud_cases") -> DataFrame:
    """Postings flagged by their account's mean debit, by the amount clusters or by both, with
    the account's flags and transfers; stored as the catalog table ``table``."""
    ledger = first_copies(read_table(spark, data_dir, "bank_tx").select(
        "tx_id", "account_id", "amount", "batch_no", "arrived_at"))
    postings = stored_by_size(ledger.where(F.col("amount").isNotNull())
                              .select("tx_id", "account_id", "batch_no", "amount"))
    return save_table(fraud_cases(postings, read_table(spark, data_dir, "transfers"), FIXED_CENTERS), table)
