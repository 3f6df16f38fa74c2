"""Balances over time: averages of whole months, and month ends that late postings changed.

Both first reduce the ledger to one row for each account and day or month, so an account's
window is bounded by the calendar however much it posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import exact, month_of
from .ledger import booked


def average_balances(ledger: DataFrame) -> DataFrame:
    """``account_id, month, days, average, lowest, closing`` of every account's daily balance.

    An account is followed from its first booking day to the last day of the whole ledger.  A
    balance holds until the account's next posting, so each posting day is cut at month ends
    and weighted by its days; days without postings never become rows.
    """
    days = booked(ledger).groupBy("account_id", "day").agg(F.sum(exact("amount")).alias("net"))
    end = days.agg(F.date_add(F.max("day"), 1).alias("end"))
    along = Window.partitionBy("account_id").orderBy("day")
    held = (days.crossJoin(F.broadcast(end))
            .withColumn("balance", F.sum("net").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("until", F.coalesce(F.lead("day").over(along), F.col("end"))))
    starts = F.sequence(F.trunc("day", "month"), F.trunc(F.date_sub("until", 1), "month"), F.expr("interval 1 month"))
    parts = held.select("account_id", "day", "until", "balance", F.explode(starts).alias("start"))
    n = F.datediff(F.least("until", F.add_months("start", 1)), F.greatest("day", "start"))
    months = parts.withColumn("n", n).groupBy("account_id", "start").agg(
        F.sum("n").alias("days"), F.sum(F.col("balance") * F.col("n")).alias("held"), F.min("balance").alias("lowest"),
        F.max_by("balance", "day").alias("closing"))
    return months.select(
        "account_id", month_of("start").alias("month"), "days", (F.col("held").cast("double") / F.col("days")).alias("average"),
        F.col("lowest").cast("double").alias("lowest"), F.col("closing").cast("double").alias("closing"))


def restated_month_ends(ledger: DataFrame) -> DataFrame:
    """``account_id, month, reported, restated, late_rows`` of month ends with late postings.

    A posting is late for every month end from its booking month on that had passed when it
    arrived.  ``restated`` is the balance at the month's end, ``reported`` the part of it that
    had arrived by then.
    """
    first, arrived = F.trunc("day", "month"), F.trunc(F.to_date("arrived_at"), "month")
    rows = booked(ledger).select("account_id", exact("amount").alias("amount"), first.alias("first"), arrived.alias("arrived"))
    booked_in = rows.groupBy("account_id", F.col("first").alias("start")).agg(F.sum("amount").alias("net"))
    missed = F.sequence("first", F.add_months("arrived", -1), F.expr("interval 1 month"))
    late = (rows.where("arrived > first").groupBy("account_id", "first", "arrived")
            .agg(F.sum("amount").alias("late"), F.count(F.lit(1)).alias("late_rows"))
            .select("account_id", F.explode(missed).alias("start"), "late", "late_rows"))
    months = booked_in.unionByName(late, allowMissingColumns=True).groupBy("account_id", "start").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("net", "late", "late_rows")])
    up_to = Window.partitionBy("account_id").orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (months.withColumn("restated", F.sum("net").over(up_to)).where("late_rows > 0").select(
        "account_id", month_of("start").alias("month"), (F.col("restated") - F.col("late")).cast("double").alias("reported"),
        F.col("restated").cast("double").alias("restated"), F.col("late_rows").cast("bigint").alias("late_rows")))
