import random
from collections import Counter, defaultdict

import pytest

from ledgerwise.functions.text import Tokenizer
from ledgerwise.operators.cases import suspicious_postings
from ledgerwise.operators.components import connected_components
from ledgerwise.operators.graph import linked_groups
from ledgerwise.operators.statements import account_statements
from ledgerwise.operators.text import compare_tokenizers, keywords
from ledgerwise.plans import clustering, graph, ledger, load_sql, text
from oracle import check_against_sql

JOBS = [(graph, "large_transfer_groups"), (ledger, "account_statements"), (clustering, "fraud_case_report"),
        (text, "tokenizer_report"), (text, "book_keywords")]


@pytest.mark.parametrize("module,name", JOBS, ids=[name for _, name in JOBS])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_job_matches_sql(spark, request, module, name, which):
    data_dir = request.getfixturevalue(which)
    check_against_sql(getattr(module, name)(spark, data_dir), data_dir, load_sql(module.__file__, name), context=name)


def _union(pairs):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in list(root)}


def _graphs():
    rng = random.Random(5)
    sparse = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    chain = [(i, i + 1) for i in range(1000, 1300)]
    rng.shuffle(chain)
    hub = [(5000, i) for i in range(5001, 5400)]
    return sparse + chain + hub + hub[:9] + [(9000, 9000), (9001, 9000)[::-1]]


def test_components_equal_a_union_of_all_links(spark):
    pairs = _graphs()
    links = spark.createDataFrame([*pairs, (None, 1), (2, None), (None, None)], "a long, b long")
    found = connected_components(links).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == _union(pairs)


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_groups_do_not_depend_on_the_direction_of_transfers(spark):
    edges = [(a, b, float(i)) for i, (a, b) in enumerate(_graphs())]
    groups = {r.account_id: r for r in linked_groups(spark.createDataFrame(edges, "src long, dst long, amount double")).collect()}
    turned = linked_groups(spark.createDataFrame([(b, a, x) for a, b, x in edges], "src long, dst long, amount double"))
    assert {r.account_id: r.group_id for r in turned.collect()} == {a: r.group_id for a, r in groups.items()}
    assert all(groups[a].group_id == groups[b].group_id for a, b, _ in edges)
    assert sum({r.group_id: r.group_transfers for r in groups.values()}.values()) == len(edges)
    assert Counter(r.group_id for r in groups.values()) == {r.group_id: r.group_accounts for r in groups.values()}
    assert all(r.received == sum(b == a for _, b, _ in edges) for a, r in groups.items())


def test_statements_open_where_the_last_one_closed(spark):
    """One account holds nearly all of these made-up postings."""
    rng = random.Random(3)
    rows = [(i, 1 if i % 50 else 2, f"2024-{rng.randrange(1, 5):02d}-{rng.randrange(1, 29):02d}",
             f"2024-01-{rng.randrange(1, 29):02d} {rng.randrange(24):02d}:00:00", rng.randrange(-999, 999) / 100)
            for i in range(3000)] + [(9001, 1, None, "2024-01-01 00:00:00", 5.0), (9002, 1, "2024-01-01", "2024-01-01 00:00:00", None)]
    df = spark.createDataFrame(rows, "tx_id long, account_id long, date string, ts string, amount double")
    lines = defaultdict(list)
    for r in account_statements(df.withColumn("ts", df.ts.cast("timestamp")).selectExpr("*", "'x' desc")).collect():
        lines[r.account_id, r.month].append(r)
    assert sum(len(s) - 2 for s in lines.values()) == 3000
    balance = {1: 0, 2: 0}
    for (account, month), statement in sorted(lines.items()):
        statement.sort(key=lambda r: r.line_no)
        assert [r.line_no for r in statement] == list(range(len(statement)))
        assert [r.kind for r in statement] == ["opening"] + ["entry"] * (len(statement) - 2) + ["closing"]
        expected = sorted((x for x in rows[:3000] if x[1] == account and x[2].startswith(month)), key=lambda x: (x[2], x[3], x[0]))
        assert [r.tx_id for r in statement[1:-1]] == [x[0] for x in expected]
        assert round(statement[0].balance * 100) == balance[account]
        for r, x in zip(statement[1:-1], expected):
            balance[account] += round(x[4] * 100)
            assert r.balance == balance[account] / 100
        assert statement[-1].balance == balance[account] / 100
        assert round(statement[-1].amount * 100) == sum(round(x[4] * 100) for x in expected)


def test_postings_are_flagged_by_means_worked_out_by_hand(spark):
    """Made-up debits of 10 and 20 in batch 0 (mean 15), 30 in batch 2 (mean 20); 0.67 and 1.33
    have a mean of 1, and 1.33 is not above 1.33 times that."""
    rows = [(1, 7, 0, -10.0), (2, 7, 0, -20.0), (3, 7, 2, -30.0), (4, 7, 1, 500.0), (5, 8, 0, -0.67), (6, 8, 0, -1.33),
            (7, 8, 0, None), (8, 8, 0, 0.0), (9, 9, 0, -150.0), (10, 9, 0, 1500.0)]
    postings = spark.createDataFrame(rows, "tx_id long, account_id long, batch_no long, amount double")
    found = {r.tx_id: (r.by_mean, r.by_cluster) for r in suspicious_postings(postings, [-280.0, -20.0, 500.0, 1700.0]).collect()}
    assert found == {2: (True, False), 3: (True, False), 9: (False, True), 10: (False, True)}


def test_tokenizers_on_lines_counted_by_hand(spark):
    lines = spark.createDataFrame([("A b  a",), ("",), ("a|B",)], "line string")
    kept = Tokenizer("kept", " ", lower=False, keep_blank=True)
    bars = Tokenizer("bars", " |")
    whole = Tokenizer("whole", "", keep_blank=True)
    found = {r.tokenizer: tuple(r)[1:] for r in compare_tokenizers(lines, [kept, bars, whole]).collect()}
    assert found == {"kept": (6, 2, 5, "", 2), "bars": (5, 0, 2, "a", 3), "whole": (3, 1, 3, "", 1)}
    assert [tuple(r) for r in compare_tokenizers(lines.limit(0), [bars]).collect()] == [("bars", 0, 0, 0, None, 0)]


def test_keywords_break_ties_by_word_and_skip_common_words(spark):
    rows = [(1, "the Fox the fox"), (1, "the owl"), (2, "the cat bat"), (3, "the cat"), (4, " ")]
    found = keywords(spark.createDataFrame(rows, "doc_id long, line string"), Tokenizer("words", " "), k=2).collect()
    assert [(r.doc_id, r.rank, r.word, r.n, r.books) for r in sorted(found)] == [
        (1, 1, "fox", 2, 1), (1, 2, "owl", 1, 1), (2, 1, "bat", 1, 1), (2, 2, "cat", 1, 2), (3, 1, "cat", 1, 2), (3, 2, "the", 1, 3)]


def test_rows_of_a_busy_key_are_split_over_tasks(spark):
    from pyspark.sql import functions as F
    from ledgerwise.operators.joins import lookup

    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
             "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        rows = spark.range(0, 200_000, 1, 8).select(F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 50).alias("k"), "id")
        joined = lookup(rows, rows.groupBy("k").agg(F.count("*").alias("n")), ["k"])
        assert joined.count() == 200_000
        sizes = joined.groupBy(F.spark_partition_id()).count()
        assert max(r["count"] for r in sizes.collect()) < 100_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
