"""Structured Streaming jobs over the transaction feed, the posted ledger and the books.

Feeds are replayed from their tables one arrival batch per trigger
(:class:`~ledgerwise.streaming.replay.BatchReplay`); each job checkpoints its progress
and writes idempotent per-batch sinks, so it can be stopped and restarted at any batch.
Every job returns the final content of its sink once the replay has finished.
"""

from __future__ import annotations

import os
from math import gcd

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField

from ...functions.money import exact
from ...operators import text as T
from ...session import new_work_dir
from ...sources.glossary import parse_glossary
from ...sources.tables import read_table
from ...streaming.alerts import PriorAlerts, RunningAlerts, WindowAllAlerts, WindowNewAlerts
from ...streaming.replay import BatchReplay, is_written
from ...streaming.state import BatchTable, batches_in

LINE_ROW = ["line_id", "batch_no", "date", "desc", "amount"]
LINE_FIELDS = [StructField("line_id", LongType()), StructField("batch_no", LongType()),
               StructField("date", StringType()), StructField("desc", StringType()),
               StructField("amount", DoubleType())]
ACCOUNT = [StructField("account_id", LongType())]
DEBIT_ROW = ["tx_id", "account_id", "ts", "amount", "batch_no", "arrived_at"]


def _work(spark, work_dir, name):
    return work_dir or new_work_dir(spark, name)


def _checkpoint(work: str) -> str:
    return os.path.join(work, "checkpoint")


def _feed(spark, data_dir, work) -> BatchReplay:
    return BatchReplay(read_table(spark, data_dir, "tx_feed_lines"), "batch_no", os.path.join(work, "replay"))


def _bank(spark, data_dir, work, columns=("*",)) -> BatchReplay:
    return BatchReplay(read_table(spark, data_dir, "bank_tx").select(*columns), "batch_no", os.path.join(work, "replay"))


def _first_debits(stream: DataFrame, copies_within: str | None = None) -> DataFrame:
    """Debits of the first copy of each tx_id (streaming deduplication keeps the first
    copy seen; batches arrive in ascending order and copies within a batch are equal).

    Every tx_id is remembered for good unless the feed is known to repeat none later than
    ``copies_within`` after its first arrival; then older ones are forgotten.
    """
    if copies_within is None:
        first = stream.dropDuplicates(["tx_id"])
    else:
        first = stream.withWatermark("arrived_at", copies_within).dropDuplicatesWithinWatermark(["tx_id"])
    return first.where(F.col("amount").isNotNull() & (F.col("amount") < 0))


def stream_replay_batches(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Replay ``bank_tx`` one batch per trigger into a sink; return the sink's rows."""
    work = _work(spark, work_dir, "replay-bank")
    replay = _bank(spark, data_dir, work)
    sink = BatchTable(spark, os.path.join(work, "sink"), "trigger")

    def write(df, epoch_id):
        sink.write(df.withColumn("trigger", F.lit(epoch_id).cast("bigint")))

    replay.run(lambda: replay.stream().writeStream.foreachBatch(write)
               .option("checkpointLocation", _checkpoint(work)).start())
    return sink.read().select(*replay.columns)


def stream_replay_triggers(spark: SparkSession, sink_dir: str) -> DataFrame:
    """``trigger, batch_no, n`` of a replay sink (which batches each trigger carried)."""
    return (spark.read.parquet(sink_dir).groupBy("trigger", "batch_no")
            .agg(F.count(F.lit(1)).alias("n")))


def running_alert_stats(spark: SparkSession, work_dir: str) -> DataFrame:
    """The per-batch running stats (batch_no, n, total, mean) a running-alerts job wrote."""
    handler = RunningAlerts(spark, os.path.join(work_dir, "state"), [], [], LINE_ROW)
    return handler.running_stats().select("batch_no", "n", "total", "mean")


def _bank_alert_job(spark, data_dir, work, handler):
    replay = _bank(spark, data_dir, work, DEBIT_ROW)
    first = BatchTable(spark, os.path.join(work, "debits"), "trigger")

    def on_batch(df, epoch_id):
        debits = first.stored(df, epoch_id)
        handler(debits, batches_in(debits))

    replay.run(lambda: _first_debits(replay.stream()).writeStream.foreachBatch(on_batch)
               .option("checkpointLocation", _checkpoint(work)).start())
    return handler


def account_running_alerts_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per account: debits above 1.33 times the account's running mean including the batch."""
    work = _work(spark, work_dir, "account-running-alerts")
    cols = ["account_id", "tx_id", "batch_no", "amount"]
    handler = RunningAlerts(spark, os.path.join(work, "state"), ["account_id"], ACCOUNT, cols)
    return _bank_alert_job(spark, data_dir, work, handler).result().select(*cols, "pct")


def account_window_alerts_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per account: the batch's debits above 1.33 times the account's mean over five batches."""
    work = _work(spark, work_dir, "account-window-alerts")
    cols = ["account_id", "tx_id", "batch_no", "amount"]
    handler = WindowNewAlerts(spark, os.path.join(work, "state"), ["account_id"], ACCOUNT, cols, window=5)
    return _bank_alert_job(spark, data_dir, work, handler).result().select(*cols, "pct")


def account_window_review_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per account and batch: every debit of the last three batches above 1.33 times the
    account's mean debit in them."""
    work = _work(spark, work_dir, "account-window-review")
    last_batch = read_table(spark, data_dir, "bank_tx").agg(F.max("batch_no")).first()[0]
    fields = [*ACCOUNT, StructField("tx_id", LongType()), StructField("batch_no", LongType()),
              StructField("amount", DoubleType())]
    handler = WindowAllAlerts(spark, os.path.join(work, "state"), fields, window=3, keys=("account_id",))
    _bank_alert_job(spark, data_dir, work, handler).finish(last_batch)
    return handler.result().select("window_end", "account_id", "tx_id", "batch_no", "amount", "pct")


def account_prior_alerts_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per account: each debit above 1.33 times the mean of the account's earlier debits."""
    work = _work(spark, work_dir, "account-prior-alerts")
    cols = ["account_id", "tx_id", "batch_no", "ts", "amount"]
    handler = PriorAlerts(spark, os.path.join(work, "state"), ["account_id"], ACCOUNT, cols)
    return _bank_alert_job(spark, data_dir, work, handler).result().select(*cols, "prior_n", "prior_mean")


def _micros(spark, interval: str) -> int:
    """Microseconds of a fixed interval such as '10 seconds'."""
    return spark.sql(f"SELECT unix_micros(timestamp_micros(0) + INTERVAL '{interval}')").first()[0]


def _window_stats(spark, data_dir, work, keys, length, slide, copies_within) -> DataFrame:
    """``keys, window_start, window_end, n, total, mean`` of debits in sliding event-time windows.

    Each batch adds its own count and sum for every pane it touches, the longest spans of time
    that no window's border cuts, and a window's result is the sum over its panes.  So a debit counts however late it arrives, a row dated far ahead makes no
    other row too late, and no open windows are held in memory.  A batch that runs again
    replaces what it added.
    """
    replay = _bank(spark, data_dir, work, DEBIT_ROW)
    added = BatchTable(spark, os.path.join(work, "panes"), "trigger")
    pane = f"{gcd(_micros(spark, length), _micros(spark, slide))} microseconds"

    def add(debits, epoch_id):
        added.write(debits.groupBy(*keys, F.window("ts", pane).start.alias("pane"))
                    .agg(F.count(F.lit(1)).alias("n"), F.sum(exact("amount")).alias("total")), epoch_id)

    replay.run(lambda: _first_debits(replay.stream(), copies_within).writeStream.foreachBatch(add)
               .option("checkpointLocation", _checkpoint(work)).start())
    panes = added.read().groupBy(*keys, "pane").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    windows = panes.groupBy(*keys, F.window("pane", length, slide).alias("w")).agg(
        F.sum("n").alias("n"), F.sum("total").cast("double").alias("total"))
    return windows.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n", "total",
                          (F.col("total") / F.col("n")).alias("mean"))


def stream_window_stats(spark: SparkSession, data_dir: str, work_dir: str | None = None, length: str = "10 seconds",
                        slide: str = "2 seconds", copies_within: str | None = None) -> DataFrame:
    """Debit count, sum and mean per sliding event-time window, late rows included."""
    return _window_stats(spark, data_dir, _work(spark, work_dir, "window-stats"), [], length, slide, copies_within)


def account_window_stats_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                length: str = "10 seconds", slide: str = "2 seconds",
                                copies_within: str | None = None) -> DataFrame:
    """Debit count, sum and mean of every account per sliding event-time window."""
    work = _work(spark, work_dir, "account-window-stats")
    return _window_stats(spark, data_dir, work, ["account_id"], length, slide, copies_within)


def translation_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       triggers: int = 8) -> DataFrame:
    """Book lines arriving as a stream, translated word by word with the glossary.

    The glossary is parsed once and kept for every micro-batch; the books are staged as
    files, as many as their size asks for, and read in about ``triggers`` micro-batches.  A
    restart on the same ``work_dir`` goes on with the files already staged.
    """
    work = _work(spark, work_dir, "translation-stream")
    glossary = parse_glossary(read_table(spark, data_dir, "glossary_lines")).checkpoint(eager=True)
    lines = read_table(spark, data_dir, "corpus_lines")
    staged = os.path.join(work, "staged")
    if not is_written(staged):
        lines.repartitionByRange("doc_id", "line_no").write.mode("overwrite").parquet(staged)
    files = len(spark.read.schema(lines.schema).parquet(staged).inputFiles())
    sink = BatchTable(spark, os.path.join(work, "sink"), "trigger")

    def write(df, epoch_id):
        out = T.translate_lines(df, glossary).drop("n_known")
        sink.write(out.withColumn("trigger", F.lit(epoch_id).cast("bigint")))

    query = (spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", max(1, -(-files // triggers))).parquet(staged)
             .writeStream.foreachBatch(write).trigger(availableNow=True)
             .option("checkpointLocation", _checkpoint(work)).start())
    query.awaitTermination()
    return sink.read().select("doc_id", "line_no", "translated")


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited transaction text from a TCP socket, as a stream of ``line``
    (run with ``trigger(processingTime='1 second')`` or ``'2 seconds'``)."""
    return (spark.readStream.format("socket").option("host", host).option("port", port).load()
                 .select(F.col("value").alias("line")))
