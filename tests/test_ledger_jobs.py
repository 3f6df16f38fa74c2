import pytest

from ledgerwise.plans import load_sql
from ledgerwise.plans import ledger as jobs
from oracle import check_against_sql

LEDGER_JOBS = [
    "filter_by_sign", "project_month", "daily_totals", "daily_balance", "monthly_totals",
    "monthly_balance", "daily_top_debits", "downsample_series", "top_credits", "top_debits",
    "global_stats", "long_descriptions", "account_stats", "account_daily_balance",
    "account_monthly_totals", "cached_ledger_report",
]


def test_first_copy_wins(spark):
    from ledgerwise.operators.ledger import first_copies
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1)
    rows = [
        (1, 0, t0 + dt.timedelta(hours=2), -5.0),
        (1, 0, t0 + dt.timedelta(hours=1), -7.0),
        (1, 1, t0, -9.0),
        (2, 3, t0, 4.0),
    ]
    df = spark.createDataFrame(rows, "tx_id long, batch_no long, arrived_at timestamp, amount double")
    got = {r.tx_id: r.amount for r in first_copies(df).collect()}
    assert got == {1: -7.0, 2: 4.0}


def test_round_half_up_and_sign(spark):
    from ledgerwise.functions.money import round_half_up, side_of

    df = spark.createDataFrame([(-0.5,), (-0.51,), (-2.5,), (-0.004,), (0.0,)], "a double")
    got = df.select(round_half_up("a").alias("r"), side_of("a").alias("s")).collect()
    assert [r.r for r in got] == [0, -1, -2, 0, 0]
    assert [r.s for r in got] == ["debit", "debit", "debit", "debit", None]


def test_approx_active_accounts_within_tolerance(spark, sf_dir):
    from oracle import run_sql

    got = {r.month: r.accounts for r in jobs.approx_active_accounts(spark, sf_dir).collect()}
    _, exact = run_sql(sf_dir, """
        SELECT strftime(CAST(try_strptime("date", '%Y-%m-%d') AS DATE), '%Y-%m') m,
               count(DISTINCT account_id) FROM bank_tx
        WHERE try_strptime("date", '%Y-%m-%d') IS NOT NULL GROUP BY 1""")
    assert set(got) == {m for m, _ in exact}
    for m, n in exact:
        assert abs(got[m] - n) <= 0.05 * n


def test_account_balance_alerts_matches_sql(spark, sf_dir):
    check_against_sql(jobs.account_balance_alerts(spark, sf_dir), sf_dir,
                      load_sql(jobs.__file__, "account_balance_alerts"), rel=1e-7, abs_tol=1e-4,
                      context="account_balance_alerts")
