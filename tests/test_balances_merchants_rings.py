import math
import re
import random
from itertools import permutations

import pytest

from ledgerwise.functions.text import Tokenizer
from ledgerwise.operators.balances import average_balances, restated_month_ends
from ledgerwise.operators.glossary_gaps import glossary_gaps
from ledgerwise.operators.merchants import merchant_months
from ledgerwise.operators.rings import three_account_rings
from ledgerwise.plans import graph, ledger, load_sql, text
from oracle import check_against_sql

JOBS = [(ledger, "account_average_balances"), (ledger, "month_end_restatements"), (ledger, "merchant_report"),
        (graph, "transfer_round_trips"), (text, "glossary_gaps")]


@pytest.mark.parametrize("module,name", JOBS, ids=[name for _, name in JOBS])
def test_job_matches_sql(spark, odd_dir, module, name):
    check_against_sql(getattr(module, name)(spark, odd_dir), odd_dir, load_sql(module.__file__, name), context=name)


def _ledger(spark, rows):
    df = spark.createDataFrame(rows, "account_id long, date string, arrived string, amount double, desc string")
    return df.selectExpr("*", "cast(arrived as timestamp) arrived_at")


def test_balances_and_restatements_worked_out_by_hand(spark):
    """Made-up postings: account 1 holds 10 for 30 days of January and 13 for one, and the 3 arrive in March."""
    rows = _ledger(spark, [(1, "2024-01-01", "2024-01-01 05:00:00", 10.0, ""), (1, "2024-01-31", "2024-03-01 00:00:00", 3.0, ""),
                           (2, "2024-03-02", "2024-03-02 00:00:00", -1.5, ""), (1, "soon", "2024-01-01 00:00:00", 9.0, "")])
    found = {(r.account_id, r.month): (r.days, r.average, r.lowest, r.closing) for r in average_balances(rows).collect()}
    assert found == {(1, "2024-01"): (31, pytest.approx(313 / 31), 10.0, 13.0), (1, "2024-02"): (29, 13.0, 13.0, 13.0),
                     (1, "2024-03"): (2, 13.0, 13.0, 13.0), (2, "2024-03"): (1, -1.5, -1.5, -1.5)}
    assert sorted(map(tuple, restated_month_ends(rows).collect())) == [(1, "2024-01", 10.0, 13.0, 1), (1, "2024-02", 10.0, 13.0, 1)]


def test_merchants_are_read_from_descriptions(spark):
    texts = [(" Card Purchase 123 THE SHOP", -5.0), ("Card Purchase 9 " + "M" * 26 + "rest", -1.0), ("Card Purchase x SHOP", -9.0),
             ("Refund, card purchase - THE SHOP MEMO: sorry MEMO: x", 2.0), ("Card Purchase 7  ", -9.0), (None, -9.0), ("card purchase 1 A", -9.0)]
    rows = _ledger(spark, [(i % 2, "2024-01-01", "2024-01-01 00:00:00", amount, desc) for i, (desc, amount) in enumerate(texts)])
    assert sorted(map(tuple, merchant_months(rows).collect())) == [
        ("M" * 26, "2024-01", 1, 1.0, 0, 0.0, 1), ("THE SHOP", "2024-01", 1, 5.0, 1, 2.0, 2)]


def test_rings_equal_all_triples(spark):
    rng = random.Random(4)
    edges = {(rng.randrange(14), rng.randrange(14), float(rng.randrange(1, 9))) for _ in range(90)}
    edges |= {(99, i, 1.0) for i in range(14)} | {(i, 99, 2.0) for i in range(0, 14, 3)}
    totals, counts = {}, {}
    for a, b, amount in edges:
        totals[a, b], counts[a, b] = totals.get((a, b), 0) + amount, counts.get((a, b), 0) + 1
    expected = [(a, b, c, counts[a, b] + counts[b, c] + counts[c, a], min(totals[a, b], totals[b, c], totals[c, a]))
                for a, b, c in permutations([*range(14), 99], 3) if a < min(b, c) and {(a, b), (b, c), (c, a)} <= set(totals)]
    found = three_account_rings(spark.createDataFrame(list(edges), "src long, dst long, amount double")).collect()
    assert sorted(map(tuple, found)) == sorted(expected) and expected


def test_gaps_list_entries_one_character_away(spark):
    lines = spark.createDataFrame([(1, "Tree tre treee"), (2, "trre eert, tre"), (2, "free")], "doc_id long, line string")
    sources = spark.createDataFrame([("TREE",), ("tee",), ("tre e",), ("t",)], "source string")
    found = {r.word: (r.n, r.books, r.similar) for r in glossary_gaps(lines, sources, Tokenizer("words", " ,")).collect()}
    assert found == {"tre": (2, 2, ["tee", "tree"]), "treee": (1, 1, ["tre e", "tree"]), "trre": (1, 1, ["tree"]),
                     "eert": (1, 1, []), "free": (1, 1, ["tree"])}


def test_rows_that_may_close_a_ring_are_shuffled_as_bare_numbers(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0)], "src long, dst long, amount double")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = three_account_rings(edges)
        plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    inputs = [re.findall(r"(\w+)#", columns) for columns in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)]
    pairs = [set(columns) for columns in inputs if "x" in columns and {"z", "z_place"} & set(columns) and {"y", "y_place"} & set(columns)]
    assert pairs == [{"x", "y", "z", "by_y", "by_z"}]
