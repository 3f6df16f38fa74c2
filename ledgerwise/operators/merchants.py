"""Card purchases and refunds by merchant, read from the bank's transaction descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import exact, month_of
from .ledger import booked

# 'Card Purchase ', a number and a space; the next 26 characters hold the merchant.
PURCHASE = r"(?s)^Card Purchase [0-9]+ (.{0,26})"
# The merchant follows, up to ' MEMO: ' if there is one.
REFUND = "Refund, card purchase - "
MEMO = " MEMO: "


def merchant_months(ledger: DataFrame) -> DataFrame:
    """``merchant, month, purchases, spent, refunds, refunded, accounts`` per booking month.

    Sums are taken for each account first, which also leaves one row for each customer to count,
    so a merchant that everybody buys from is spread over its customers.
    """
    text = F.trim("desc")
    bought = text.rlike(PURCHASE)
    merchant = F.when(bought, F.regexp_extract(text, PURCHASE, 1)).when(
        text.startswith(REFUND), F.substring_index(F.substring(text, len(REFUND) + 1, 1 << 30), MEMO, 1))
    rows = booked(ledger).select(
        F.trim(merchant).alias("merchant"), month_of("day").alias("month"), "account_id", bought.alias("bought"),
        exact("amount").alias("amount")).where("merchant <> ''")
    sums = []
    for condition, n, total, sign in ((F.col("bought"), "purchases", "spent", -1), (~F.col("bought"), "refunds", "refunded", 1)):
        sums += [F.count(F.when(condition, 1)).alias(n), F.sum(F.when(condition, sign * F.col("amount")).otherwise(0)).alias(total)]
    customers = rows.groupBy("merchant", "month", "account_id").agg(*sums)
    return customers.groupBy("merchant", "month").agg(
        F.sum("purchases").alias("purchases"), F.sum("spent").cast("double").alias("spent"), F.sum("refunds").alias("refunds"),
        F.sum("refunded").cast("double").alias("refunded"), F.count(F.lit(1)).alias("accounts"))
