"""Account statements: every posting with the exact balance after it.

A busy account can hold a large share of all postings, so no step keeps an account, or even
its month, in one task.  Postings are cut into the hours of each booking day: at most 24 for each
day of an account, as long as postings are booked on the day they happen.  The hours' totals are
summed up along the account; a posting's balance is the sum carried into its hour plus the sum
inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import exact, month_of
from ..sources.tables import stored_by_size
from .ledger import booked

HOUR_US = 3_600_000_000


def account_statements(ledger: DataFrame) -> DataFrame:
    """``account_id, month, line_no, kind, tx_id, day, desc, amount, balance``.

    For each account and booking month with a posting: an 'opening' line (number 0) with the
    balance of all earlier months, an 'entry' for each posting in the order of day, ``ts`` and
    ``tx_id``, and a 'closing' line with the month's sum and last balance.  Postings without a
    booking day or an amount are left out.
    """
    rows = (booked(ledger)
            .withColumn("hour", F.coalesce(F.floor(F.unix_micros("ts") / F.lit(HOUR_US)), F.lit(-1)))
            .select("account_id", "day", "hour", "ts", "tx_id", "desc", "amount", exact("amount").alias("exact")))
    hour = ["account_id", "day", "hour"]

    earlier = Window.unboundedPreceding, -1
    along = Window.partitionBy("account_id").orderBy("day", "hour").rowsBetween(*earlier)
    in_month = Window.partitionBy("account_id", "month").orderBy("day", "hour").rowsBetween(*earlier)
    hours = rows.groupBy(*hour).agg(F.sum("exact").alias("total"), F.count(F.lit(1)).alias("n"))
    hours = stored_by_size(
        hours.withColumn("month", month_of("day"))
        .withColumn("carried", F.coalesce(F.sum("total").over(along), F.lit(0)))
        .withColumn("lines", F.coalesce(F.sum("n").over(in_month), F.lit(0))))

    inside = Window.partitionBy(*hour).orderBy("ts", "tx_id").rowsBetween(Window.unboundedPreceding, 0)
    entries = (rows.withColumn("so_far", F.sum("exact").over(inside))
               .withColumn("line", F.count(F.lit(1)).over(inside))
               .join(hours, hour)
               .select("account_id", "month", (F.col("lines") + F.col("line")).alias("line_no"),
                       F.lit("entry").alias("kind"), "tx_id", "day", "desc", "amount",
                       (F.col("carried") + F.col("so_far")).cast("double").alias("balance")))

    months = hours.groupBy("account_id", "month").agg(
        F.min_by("carried", F.struct("day", "hour")).alias("opening"),
        F.sum("total").alias("net"), F.sum("n").alias("n"))
    opening = months.select(
        "account_id", "month", F.lit(0).cast("bigint").alias("line_no"), F.lit("opening").alias("kind"),
        F.col("opening").cast("double").alias("balance"))
    closing = months.select(
        "account_id", "month", (F.col("n") + 1).alias("line_no"), F.lit("closing").alias("kind"),
        F.col("net").cast("double").alias("amount"), (F.col("opening") + F.col("net")).cast("double").alias("balance"))
    return (entries.unionByName(opening, allowMissingColumns=True)
            .unionByName(closing, allowMissingColumns=True))
