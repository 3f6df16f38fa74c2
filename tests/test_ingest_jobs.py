import os

import pytest

from ledgerwise.plans import ingest as jobs
from ledgerwise.plans import load_sql
from oracle import assert_same_rows, check_against_sql, rows_of


@pytest.mark.parametrize("name", ["ledger_json_report"])
def test_report_sql_and_dsl_agree(spark, sf_dir, name):
    job = getattr(jobs, name)
    assert_same_rows(rows_of(job(spark, sf_dir)), rows_of(job(spark, sf_dir, dsl=True)), context=name)


def test_json_rules_on_small_lines(spark):
    from ledgerwise.sources.json_lines import parse_json_lines

    lines = spark.createDataFrame([
        (1, '{"amount": -5.5, "desc": "caf\\u00e9", "date": "2024-01-01"}'),
        (2, '{"date": "2024-01-01", "desc": "x", "amount": "3.0"}'),
        (3, '{"date": "2024-01-01", "desc": "x", "amount": null}'),
        (4, '{"date": "2024-01-01", "desc": "x"}'),
        (5, '{"date": "2024-01-01", "desc": "x", "amo'),
        (6, ''),
        (7, '{"date": "2024-01-02", "memo": "m", "desc": "café", "amount": 4}')], "line_id long, line string")
    got = {r.line_id: (r.desc, r.amount) for r in parse_json_lines(lines).collect()}
    assert got == {1: ("café", -5.5), 7: ("café", 4.0)}


def test_save_ledger_table_reruns_to_same_rows(spark, tiny_dir):
    first = jobs.save_ledger_table(spark, tiny_dir, name="ledger_rerun_test").count()
    again = jobs.save_ledger_table(spark, tiny_dir, name="ledger_rerun_test")
    assert again.count() == first
    check_against_sql(again, tiny_dir, load_sql(jobs.__file__, "save_ledger_table"), context="save_ledger_table")


def test_upsert_resumes_and_reruns_are_noops(spark, tiny_dir, tmp_path):
    from ledgerwise.operators import upsert
    from ledgerwise.sources.tables import read_table

    target = str(tmp_path / "ledger")
    tx = read_table(spark, tiny_dir, "bank_tx")
    assert upsert.upsert_batches(tx, target, stop_after=20) == 20
    upsert.merge_batch(tx, 20, target)  # rerun of a merged batch
    upsert.upsert_batches(tx, target)
    merged = upsert.read_ledger(tx, target)
    check_against_sql(merged, tiny_dir, load_sql(jobs.__file__, "ledger_upsert_by_batch"),
                      context="ledger_upsert_by_batch")


def test_merging_more_batches_reads_the_ledger_no_more_often(spark, tmp_path, monkeypatch):
    """Made-up transactions; number 1 comes in every batch, and each batch has one without a number."""
    from ledgerwise.operators import upsert

    reads, read = [], upsert._read_or_none
    monkeypatch.setattr(upsert, "_read_or_none", lambda *args: reads.append(args) or read(*args))
    rows = [(i, b, float(b)) for b in range(4) for i in (1, 10 + b, None)]
    tx = spark.createDataFrame(rows, "tx_id long, batch_no long, amount double").selectExpr(
        "tx_id", "7L account_id", "timestamp '2024-01-01' ts", "'2024-01-01' date", "'x' desc", "amount", "batch_no",
        "timestamp '2024-01-02' arrived_at")
    target = str(tmp_path / "ledger")
    assert upsert.upsert_batches(tx, target, stop_after=1) == 1 and upsert.upsert_batches(tx, target) == 3
    assert len(reads) == 2
    merged = spark.read.parquet(f"{target}/rows").select("tx_id", "first_batch").collect()
    assert sorted(map(str, map(tuple, merged))) == sorted(
        ["(1, 0)", *(f"({10 + b}, {b})" for b in range(4)), *(f"(None, {b})" for b in range(4))])


def test_global_row_number_matches_window(spark):
    from pyspark.sql import functions as F, Window
    from ledgerwise.operators.ranking import global_row_number

    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5003).alias("k"), "id")
    got = {r.id: r.row_no for r in global_row_number(df, [F.col("k").desc(), F.col("id")]).collect()}
    want = {r.id: r.rn for r in df.select("id", F.row_number().over(
        Window.orderBy(F.col("k").desc(), F.col("id"))).alias("rn")).collect()}
    assert got == want


def test_read_glossary_file_in_latin1(spark, tmp_path):
    from ledgerwise.sources.glossary import read_glossary_file

    # a made-up word list written for the test, with a comment, a line without a tab,
    # a third field and a repeated source whose later entry must win
    text = "# comment\nhus\thouse\nbåt\tboat\textra\nnotab\nhus\thome\n\tempty\n"
    path = tmp_path / "glossary.txt"
    path.write_bytes(text.encode("latin-1"))
    got = {r.source: r.target for r in read_glossary_file(spark, str(path)).collect()}
    assert got == {"hus": "home", "båt": "boat"}


def test_sql_and_dsl_over_a_view_agree(spark, tiny_dir):
    from pyspark.sql import functions as F
    from ledgerwise.sources.files import sql_over_view
    from ledgerwise.sources.tables import read_table

    tx = read_table(spark, tiny_dir, "bank_tx")
    via_sql = sql_over_view(tx, "tx_view_test", "SELECT tx_id, amount FROM tx_view_test WHERE amount > 0")
    via_dsl = tx.where(F.col("amount") > 0).select("tx_id", "amount")
    assert via_sql.exceptAll(via_dsl).count() == 0 and via_dsl.exceptAll(via_sql).count() == 0
