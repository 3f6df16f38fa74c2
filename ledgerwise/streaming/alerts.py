"""Debit alerts: flag debits larger than ``factor`` times a mean of debits.

Four semantics are provided, each as a ``foreachBatch`` handler:

* :class:`RunningAlerts`    - mean of every debit up to and including the batch
* :class:`WindowNewAlerts`  - mean of the last ``window`` batches; only the newest batch
  is tested, so a debit alerts at most once
* :class:`WindowAllAlerts`  - mean of the last ``window`` batches; every debit in the
  window is tested at each window end, so one debit can alert several times
* :class:`PriorAlerts`      - each debit against the mean of the debits before it

``keys`` selects the grouping: an empty list is one bank-wide mean, ``["account_id"]``
one mean per account.

Each processed batch produces one partition of the handler's output table holding
tagged rows (``kind``): the alerts, the stats, any quarantined input and the state
snapshot the next batch builds on.  The partition is written in one job and replaced
as a whole if the batch is processed again, so alerts are never lost or doubled, and
the partitions present are exactly the processed batches.

Scale notes: per-batch partial counts and sums are ``groupBy`` aggregates combined
map-side, so a hot account costs one row per task before the shuffle.  Alerts join the
batch's debits to the stats of their key through slices of each key, so that a hot account's
debits spread over many tasks.  These joins shuffle both sides, since broadcasting would gather
every account's stats in the driver at every batch; bank-wide stats are a few rows and are
broadcast.  Window re-tests store their stats first and leave busy accounts to adaptive execution.  State holds one row per key (running means), the
last ``window`` batches' partials per key (window means), or the last ``window``
batches' debits (window re-tests), never the whole history.  Within-batch ordering for
:class:`PriorAlerts` is split into time buckets so one account never lands in one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ..functions.money import exact, exceeds_exact_mean, exceeds_mean, pct_of_exact_mean, pct_of_mean
from ..operators.joins import lookup
from .state import BatchTable, Progress

FACTOR = 1.33
PART = "processed_batch"
# Slices that one key's debits are dealt over when they meet the key's stats.
SLICES = 64


def _with_mean(df: DataFrame) -> DataFrame:
    return df.withColumn("mean", F.try_divide(F.col("total"), F.col("n").cast("double")))


def _tag(df: DataFrame, kind: str) -> DataFrame:
    return df.select(F.lit(kind).alias("kind"), *df.columns)


class _Handler:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], key_fields: list[StructField],
                 factor: float = FACTOR):
        self.spark, self.root, self.keys, self.factor = spark, root, list(keys), factor
        self.key_fields = list(key_fields)
        self.out = BatchTable(spark, os.path.join(root, "batches"), PART)
        self.progress = Progress(self.out)

    def state_schema(self) -> StructType:
        raise NotImplementedError

    def previous_state(self, batch) -> DataFrame:
        """The state snapshot of the last processed batch before ``batch`` (may be empty)."""
        return self.state_of(self.progress.previous(batch))

    def state_of(self, batch) -> DataFrame:
        """The state that was stored with a processed batch (empty for None)."""
        schema = self.state_schema()
        kinded = StructType([StructField("kind", StringType())] + schema.fields)
        rows = self.out.read_batch(batch, kinded)
        return rows.where(F.col("kind") == "state").select(*schema.fieldNames())

    def __call__(self, debits: DataFrame, batches: list, extra: DataFrame | None = None) -> None:
        """Process each arrival batch of a micro-batch in ascending order.

        ``extra`` rows (tagged with ``kind``, carrying ``batch_no``) are stored with the
        batch they belong to, e.g. quarantined input lines.
        """
        for b in batches:
            parts = self.process(debits.where(F.col("batch_no") == F.lit(b)), b)
            if extra is not None:
                parts.append(extra.where(F.col("batch_no") == F.lit(b)))
            out = parts[0]
            for p in parts[1:]:
                out = out.unionByName(p, allowMissingColumns=True)
            self.out.write(out, b)
            self.progress.mark(b)

    def process(self, debits: DataFrame, batch) -> list[DataFrame]:
        raise NotImplementedError

    def with_mean_of_key(self, debits: DataFrame, stats: DataFrame) -> DataFrame:
        """``debits`` with the ``mean`` of their key and batch, from ``stats`` with one row for each."""
        means = stats.select(*self.keys, "batch_no", "mean")
        if not self.keys:
            return debits.join(F.broadcast(means), "batch_no")
        sliced = debits.withColumn("_slice", F.pmod(F.xxhash64(*self.row_cols), F.lit(SLICES)))
        slices = sliced.select(*self.keys, "_slice").distinct()
        return sliced.hint("merge").join(means.hint("merge").join(slices, self.keys), [*self.keys, "_slice", "batch_no"])

    def rows(self, kind: str) -> DataFrame | None:
        df = self.out.read()
        return None if df is None else df.where(F.col("kind") == kind)

    def result(self) -> DataFrame | None:
        """Every alert written so far."""
        return self.rows("alert")


class RunningAlerts(_Handler):
    """Running mean including the current batch; stores the running stats per batch."""

    def __init__(self, spark, root, keys, key_fields, row_cols, factor=FACTOR):
        super().__init__(spark, root, keys, key_fields, factor)
        self.row_cols = list(row_cols)

    def state_schema(self) -> StructType:
        return StructType(self.key_fields + [StructField("n", LongType()), StructField("total", DoubleType())])

    def process(self, debits: DataFrame, batch) -> list[DataFrame]:
        prev = self.previous_state(batch)
        part = debits.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("n"),
                                             F.sum("amount").alias("total"))
        merged = (prev.unionByName(part).groupBy(*self.keys)
                  .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
                       F.coalesce(F.sum("total"), F.lit(0.0)).alias("total")))
        current = _with_mean(merged).withColumn("batch_no", F.lit(batch).cast("bigint"))
        flagged = (self.with_mean_of_key(debits, current)
                   .where(exceeds_mean("amount", "mean", self.factor))
                   .select(*self.row_cols, pct_of_mean("amount", "mean").alias("pct")))
        stats = current.hint("merge").join(part.select(*self.keys), self.keys, "left_semi") if self.keys else current
        return [_tag(flagged, "alert"), _tag(stats, "stats"), _tag(merged, "state")]

    def running_stats(self) -> DataFrame | None:
        """Per-batch running stats: ``keys, batch_no, n, total, mean``."""
        return self.rows("stats")


class WindowNewAlerts(_Handler):
    """Mean over batches ``b-window+1 .. b``; only batch b's debits are tested.

    The state is the per-key partials of the last ``window`` batches: older partials are
    dropped from each new snapshot, so state never outgrows the window.
    """

    def __init__(self, spark, root, keys, key_fields, row_cols, window=5, factor=FACTOR):
        super().__init__(spark, root, keys, key_fields, factor)
        self.row_cols, self.window = list(row_cols), window

    def state_schema(self) -> StructType:
        return StructType(self.key_fields + [StructField("n", LongType()), StructField("total", DoubleType()),
                                             StructField("part_batch", LongType())])

    def process(self, debits: DataFrame, batch) -> list[DataFrame]:
        prev = self.previous_state(batch)
        part = (debits.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
                .withColumn("part_batch", F.lit(batch).cast("bigint")))
        kept = prev.where(F.col("part_batch") >= F.lit(batch - self.window + 1)).unionByName(part)
        stats = _with_mean(kept.groupBy(*self.keys).agg(
            F.sum("n").cast("bigint").alias("n"), F.sum("total").alias("total"))
            .withColumn("batch_no", F.lit(batch).cast("bigint")))
        flagged = (self.with_mean_of_key(debits, stats)
                   .where(exceeds_mean("amount", "mean", self.factor))
                   .select(*self.row_cols, pct_of_mean("amount", "mean").alias("pct")))
        parts = [_tag(flagged, "alert"), _tag(kept, "state")]
        if not self.keys:
            parts.append(_tag(stats, "stats"))
        return parts


class WindowAllAlerts(_Handler):
    """At every window end e, test every debit of batches ``e-window+1 .. e`` against
    that window's mean, of its key or of all debits.  Window ends skipped by missing batch
    numbers are evaluated when the next batch arrives, or by :meth:`finish`.  State: each
    batch stores its own debits once, and a window reads those of its batches.  Means are
    compared as exact decimals."""

    def __init__(self, spark, root, row_fields: list[StructField], window=3, factor=FACTOR, keys: tuple[str, ...] = ()):
        super().__init__(spark, root, list(keys), [], factor)
        self.window = window
        self.row_schema = StructType(row_fields)
        self.row_cols = self.row_schema.fieldNames()
        self.sums = BatchTable(spark, os.path.join(root, "sums"), PART)

    def state_schema(self) -> StructType:
        return self.row_schema

    def process(self, debits: DataFrame, batch) -> list[DataFrame]:
        prev_batch = self.progress.previous(batch)
        first_end = batch if prev_batch is None else prev_batch + 1
        own = rows = debits.select(*self.row_cols)
        for b in self.progress.done:
            if first_end - self.window < b < batch:
                rows = rows.unionByName(self.state_of(b).where(F.col("batch_no") == F.lit(b)))
        lo = F.greatest(F.col("batch_no"), F.lit(first_end)).cast("bigint")
        hi = F.least(F.col("batch_no") + self.window - 1, F.lit(batch)).cast("bigint")
        in_windows = rows.where(lo <= hi).withColumn("window_end", F.explode(F.sequence(lo, hi)))
        stats = in_windows.groupBy(*self.keys, "window_end").agg(
            F.count(F.lit(1)).alias("n"), F.sum(exact("amount")).alias("exact_total"))
        stats = self.sums.stored(stats, batch)
        percent = round(self.factor * 100)
        periods = [*self.keys, "window_end"]
        flagged = ((lookup(in_windows, stats, periods) if self.keys else in_windows.join(F.broadcast(stats), periods))
                   .where(exceeds_exact_mean("amount", "exact_total", "n", percent))
                   .select("window_end", *self.row_cols, pct_of_exact_mean("amount", "exact_total", "n").alias("pct")))
        stats = _with_mean(stats.select(*self.keys, "window_end", "n", F.col("exact_total").cast("double").alias("total")))
        return [_tag(flagged, "alert"), _tag(stats, "stats"), _tag(own, "state")]

    def finish(self, last_batch) -> None:
        """Evaluate the windows up to ``last_batch`` if the feed ended without debits."""
        if last_batch is not None and last_batch not in self.progress.done:
            self(self.spark.createDataFrame([], self.row_schema), [last_batch])


class PriorAlerts(_Handler):
    """Each debit against the mean of the same key's earlier debits, ordered by
    (batch_no, ts, tx_id).  The first debit of a key always alerts (prior mean 0).

    Within a batch the running count and sum before each row are built in two levels:
    totals per (key, time bucket) with a prefix over buckets, then a running sum inside
    each bucket, so a hot key is spread over many buckets and tasks.
    """

    def __init__(self, spark, root, keys, key_fields, row_cols, bucket_seconds=600, factor=FACTOR):
        super().__init__(spark, root, keys, key_fields, factor)
        self.row_cols = list(row_cols)
        self.bucket_us = int(bucket_seconds) * 1_000_000

    def state_schema(self) -> StructType:
        return StructType(self.key_fields + [StructField("n", LongType()), StructField("total", DoubleType())])

    def process(self, debits: DataFrame, batch) -> list[DataFrame]:
        keys = self.keys
        prev = self.previous_state(batch)
        rows = debits.withColumn("_bucket", F.floor(F.unix_micros("ts") / F.lit(self.bucket_us)))
        per_bucket = rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("bn"),
                                                         F.sum("amount").alias("bs"))
        before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        per_bucket = (per_bucket.withColumn("bucket_n", F.coalesce(F.sum("bn").over(before), F.lit(0)))
                                .withColumn("bucket_s", F.coalesce(F.sum("bs").over(before), F.lit(0.0))))
        inside = Window.partitionBy(*keys, "_bucket").orderBy("ts", "tx_id").rowsBetween(
            Window.unboundedPreceding, -1)
        ranked = (rows.withColumn("in_n", F.count(F.lit(1)).over(inside))
                      .withColumn("in_s", F.coalesce(F.sum("amount").over(inside), F.lit(0.0))))
        prev_cols = prev.select(*keys, F.col("n").alias("prev_n"), F.col("total").alias("prev_total"))
        before_bucket = (per_bucket.select(*keys, "_bucket", "bucket_n", "bucket_s")
                         .hint("merge").join(prev_cols, keys, "left"))
        joined = ranked.hint("merge").join(before_bucket, keys + ["_bucket"])
        prior_n = (F.coalesce("prev_n", F.lit(0)) + F.col("bucket_n") + F.col("in_n")).cast("bigint")
        prior_s = F.coalesce("prev_total", F.lit(0.0)) + F.col("bucket_s") + F.col("in_s")
        scored = (joined.withColumn("prior_n", prior_n)
                        .withColumn("prior_mean", F.when(F.col("prior_n") > 0, prior_s / F.col("prior_n"))))
        flagged = (scored.where(exceeds_mean("amount", F.coalesce("prior_mean", F.lit(0.0)), self.factor))
                         .select(*self.row_cols, "prior_n", "prior_mean"))
        totals = per_bucket.groupBy(*keys).agg(F.sum("bn").alias("n"), F.sum("bs").alias("total"))
        merged = (prev.unionByName(totals).groupBy(*keys)
                  .agg(F.sum("n").cast("bigint").alias("n"), F.sum("total").alias("total")))
        return [_tag(flagged, "alert"), _tag(merged, "state")]
