"""Stream jobs run as real streams over replayed batches and are compared with batch SQL
over the same batch numbers."""

import pytest
from pyspark.sql import functions as F
from ledgerwise.plans import streams as jobs


def test_replay_gives_one_batch_per_trigger(spark, stream_dir, tmp_path):
    import os

    work = str(tmp_path / "replay")
    jobs.stream_replay_batches(spark, stream_dir, work_dir=work)
    triggers = jobs.stream_replay_triggers(spark, os.path.join(work, "sink")).collect()
    per_trigger = {}
    for r in triggers:
        per_trigger.setdefault(r.trigger, set()).add(r.batch_no)
    assert all(len(b) == 1 for b in per_trigger.values())
    order = [next(iter(per_trigger[t])) for t in sorted(per_trigger)]
    assert order == sorted(order)


def test_alerts_against_the_mean_of_earlier_debits(spark, tmp_path):
    """Made-up debits of two accounts; means before each debit are worked out by hand."""
    from pyspark.sql.types import LongType, StructField
    from ledgerwise.streaming.alerts import PriorAlerts

    rows = [(1, 7, 0, "2024-01-01 10:00:00", -10.0), (2, 7, 0, "2024-01-01 10:01:00", -20.0),
            (3, 7, 0, "2024-01-01 11:00:00", -14.0), (4, 7, 1, "2024-01-02 10:00:00", -30.0),
            (5, 8, 1, "2024-01-02 10:00:00", -5.0)]
    df = spark.createDataFrame(rows, "tx_id long, account_id long, batch_no long, ts string, amount double")
    df = df.withColumn("ts", df.ts.cast("timestamp"))
    alerts = PriorAlerts(spark, str(tmp_path), ["account_id"], [StructField("account_id", LongType())],
                         ["tx_id", "account_id", "batch_no", "amount"])
    for batch in (0, 1):
        alerts(df.where(f"batch_no = {batch}"), [batch])
    got = {r.tx_id: (r.prior_n, r.prior_mean) for r in alerts.result().collect()}
    assert got == {1: (0, None), 2: (1, -10.0), 4: (3, pytest.approx(-44 / 3)), 5: (0, None)}


def test_alert_variants_on_a_small_fixture(spark, tmp_path):
    """Three alert semantics separated by a made-up fixture (windows of two batches)."""
    from pyspark.sql.types import DoubleType, LongType, StringType, StructField
    from ledgerwise.streaming.alerts import RunningAlerts, WindowAllAlerts, WindowNewAlerts

    rows = [(1, 0, -10.0), (2, 0, -20.0), (3, 1, -100.0), (4, 1, -10.0), (5, 3, -30.0), (6, 3, -10.0)]
    df = spark.createDataFrame([(i, b, "2024-01-01", "x", a) for i, b, a in rows],
                               "line_id long, batch_no long, date string, desc string, amount double")
    cols = ["line_id", "batch_no", "date", "desc", "amount"]
    fields = [StructField("line_id", LongType()), StructField("batch_no", LongType()),
              StructField("date", StringType()), StructField("desc", StringType()),
              StructField("amount", DoubleType())]
    a = RunningAlerts(spark, str(tmp_path / "a"), [], [], cols)
    c = WindowAllAlerts(spark, str(tmp_path / "c"), fields, window=2)
    d = WindowNewAlerts(spark, str(tmp_path / "d"), [], [], cols, window=2)
    for handler in (a, c, d):
        for b in (0, 1, 3):
            handler(df.where(f"batch_no = {b}"), [b])
    assert sorted(r.line_id for r in a.result().collect()) == [2, 3]
    assert sorted((r.window_end, r.line_id) for r in c.result().collect()) == [(0, 2), (1, 3), (2, 3), (3, 5)]
    assert sorted(r.line_id for r in d.result().collect()) == [2, 3, 5]


def test_windows_after_the_last_debit_are_reviewed(spark, tmp_path):
    """Made-up debits; the feed goes on for two batches without any.  Account 7 spends 10 and 40,
    a mean of 25, so 40 is flagged while it is in the window; account 8 has exactly 1.33 times
    its mean once, which is not above it."""
    from pyspark.sql.types import DoubleType, LongType, StructField
    from ledgerwise.streaming.alerts import WindowAllAlerts

    fields = [StructField(c, LongType()) for c in ("account_id", "tx_id", "batch_no")] + [StructField("amount", DoubleType())]
    rows = spark.createDataFrame([(7, 1, 0, -10.0), (7, 2, 0, -40.0), (8, 3, 0, -0.67), (8, 4, 0, -1.33)],
                                 "account_id long, tx_id long, batch_no long, amount double")
    alerts = WindowAllAlerts(spark, str(tmp_path), fields, window=3, keys=("account_id",))
    alerts(rows, [0])
    alerts.finish(4)
    assert sorted((r.window_end, r.tx_id, r.pct) for r in alerts.result().collect()) == [(0, 2, 160), (1, 2, 160), (2, 2, 160)]


def test_a_row_dated_far_ahead_loses_no_window(spark, tmp_path):
    """Made-up debits: one is dated decades after it arrived, the others follow in later batches."""
    rows = [(1, 7, 0, "2024-01-01 00:00:01", -1.0), (2, 7, 0, "2090-01-01 00:00:01", -2.0),
            (3, 7, 1, "2024-01-01 00:00:01", -3.0), (3, 7, 2, "2024-01-01 00:00:01", -3.0)]
    df = spark.createDataFrame(rows, "tx_id long, account_id long, batch_no long, ts string, amount double")
    df.selectExpr("tx_id", "account_id", "cast(ts as timestamp) ts", "'2024-01-01' date", "'x' desc", "amount", "batch_no",
                  "timestamp '2024-01-02' + make_dt_interval(7 * cast(batch_no as int)) arrived_at").write.parquet(
        str(tmp_path / "bank_tx.parquet"))
    for copies_within in (None, "31 days"):
        windows = jobs.stream_window_stats(spark, str(tmp_path), copies_within=copies_within).collect()
        assert sorted((r.n, r.total) for r in windows) == [(1, -2.0)] * 5 + [(2, -4.0)] * 5


@pytest.mark.parametrize("kind", ["WindowNewAlerts", "RunningAlerts", "PriorAlerts"])
def test_account_alerts_gather_no_stats_in_the_driver(spark, tmp_path, kind):
    from ledgerwise.streaming import alerts

    debits = spark.createDataFrame([(1, 1, 0, -5.0)], "account_id long, tx_id long, batch_no long, amount double").withColumn(
        "ts", F.lit("2024-01-01").cast("timestamp"))
    handler = getattr(alerts, kind)(spark, str(tmp_path), ["account_id"], jobs.ACCOUNT, ["account_id", "tx_id", "batch_no", "amount"])
    for part in handler.process(debits, 0):
        assert "Broadcast" not in part._jdf.queryExecution().executedPlan().toString()


def test_a_window_review_stores_each_debit_once(spark, tmp_path):
    """Made-up debits of four batches, each in up to three windows; batch 2 brings none."""
    from pyspark.sql.types import DoubleType, LongType, StructField
    from ledgerwise.streaming.alerts import WindowAllAlerts

    fields = [StructField(c, LongType()) for c in ("account_id", "tx_id", "batch_no")] + [StructField("amount", DoubleType())]
    rows = spark.createDataFrame([(7, 1, 0, -10.0), (7, 2, 1, -40.0), (7, 3, 3, -10.0), (7, 4, 4, -10.0)],
                                 "account_id long, tx_id long, batch_no long, amount double")
    alerts = WindowAllAlerts(spark, str(tmp_path), fields, window=3, keys=("account_id",))
    for b in (0, 1, 3, 4):
        alerts(rows.where(F.col("batch_no") == b), [b])
    assert sorted(r.tx_id for r in alerts.rows("state").collect()) == [1, 2, 3, 4]
    assert sorted((r.window_end, r.tx_id, r.pct) for r in alerts.result().collect()) == [(w, 2, 160) for w in (1, 2, 3)]


def test_overlapping_windows_store_a_debit_once(spark, tmp_path):
    """A made-up debit is stored for its pane, however many windows hold it; windows need not be
    whole multiples of their slide."""
    spark.sql("SELECT 1L tx_id, 7L account_id, timestamp '2024-01-01 00:00:05' ts, '2024-01-01' date, 'x' desc, -4.0D amount, "
              "0L batch_no, timestamp '2024-01-02' arrived_at").write.parquet(str(tmp_path / "bank_tx.parquet"))
    for length, slide, windows in (("10 seconds", "2 seconds", 5), ("5 seconds", "2 seconds", 2)):
        work = str(tmp_path / f"work-{windows}")
        found = jobs.stream_window_stats(spark, str(tmp_path), work, length, slide).collect()
        assert [(r.n, r.total) for r in found] == [(1, -4.0)] * windows
        assert spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/panes").count() == 1
