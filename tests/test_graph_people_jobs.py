from collections import Counter

import numpy as np
import pytest

from ledgerwise.plans import graph as graph_jobs
from ledgerwise.plans import load_sql
from ledgerwise.plans import people as people_jobs
from oracle import check_against_sql, rows_of, assert_same_rows, run_sql

GRAPH_JOBS = ["scan_transfers", "build_graph", "top_receivers", "top_senders", "top_active",
              "threshold_subgraph", "transfer_summary", "union_all", "intersect_distinct",
              "subtract_rows", "fold_aggregate"]
PEOPLE_JOBS = ["name_lengths", "teen_flag", "teen_indicator", "teen_filter", "age_band_pairs",
               "people_sql_job", "prefix_labels", "sum_of_squares", "cross_product"]


@pytest.mark.parametrize("name", PEOPLE_JOBS)
def test_people_job_matches_sql(spark, sf_dir, name):
    df = getattr(people_jobs, name)(spark, sf_dir)
    check_against_sql(df, sf_dir, load_sql(people_jobs.__file__, name), context=name)


@pytest.mark.parametrize("name", ["people_sql_job", "teen_indicator", "sum_of_squares"])
def test_people_job_on_odd_rows(spark, odd_dir, name):
    df = getattr(people_jobs, name)(spark, odd_dir)
    check_against_sql(df, odd_dir, load_sql(people_jobs.__file__, name), context=name)


def test_sql_and_dsl_forms_agree(spark, sf_dir):
    assert_same_rows(rows_of(people_jobs.people_sql_job(spark, sf_dir)),
                     rows_of(people_jobs.people_dsl_job(spark, sf_dir)))
    assert_same_rows(rows_of(people_jobs.teen_flag(spark, sf_dir)),
                     rows_of(people_jobs.teen_flag_dsl(spark, sf_dir)))


def test_sample_rows_is_reproducible(spark, sf_dir):
    a = people_jobs.sample_rows(spark, sf_dir, 5, seed=7).collect()
    b = people_jobs.sample_rows(spark, sf_dir, 5, seed=7).collect()
    assert len(a) == 5 and len({r.person_id for r in a}) == 5
    assert sorted(a) == sorted(b)
    _, every = run_sql(sf_dir, "SELECT person_id, name, sex, age FROM people")
    by_id = {r[0]: r for r in every}
    assert all(tuple(r) == by_id[r.person_id] for r in a)


def _dense_pagerank(edges, vertices, reset=0.15, rounds=400):
    idx = {v: i for i, v in enumerate(sorted(vertices))}
    n = len(idx)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    r = np.ones(n)
    for _ in range(rounds):
        nxt = np.full(n, reset)
        contrib = np.zeros(n)
        for s, d in edges:
            contrib[idx[d]] += r[idx[s]] / out[idx[s]]
        nxt += (1 - reset) * contrib
        r = nxt
    return {v: r[i] for v, i in idx.items()}


def test_pagerank_matches_dense_fixed_point(spark, tiny_dir):
    _, edges = run_sql(tiny_dir, "SELECT DISTINCT src, dst, amount FROM transfers")
    vertices = {e[0] for e in edges} | {e[1] for e in edges}
    expected = _dense_pagerank([(s, d) for s, d, _ in edges], vertices)
    got = {r.account_id: r.rank for r in graph_jobs.pagerank(spark, tiny_dir).collect()}
    assert set(got) == vertices
    for v, r in expected.items():
        assert abs(got[v] - r) <= 1e-3 * r, (v, got[v], r)


def test_pagerank_of_more_accounts_than_are_broadcast(spark):
    """One account sends to all others; its edges lie in many blocks."""
    from ledgerwise.operators.graph import pagerank, passed_on, sender_blocks, vertices_of

    edges = [(0, i) for i in range(1, 90)] + [(i, i * 7 % 90) for i in range(1, 60)] + [(3, 4), (3, 4), (5, 5)]
    frame = spark.createDataFrame([(a, b, float(i)) for i, (a, b) in enumerate(edges)], "src long, dst long, amount double")
    found = pagerank(vertices_of(frame), frame, broadcast_max_rows=0, block_edges=10, check_every=10)
    assert {r.account_id: r.rank for r in found.collect()} == pytest.approx(_dense_pagerank(edges, set(range(90))), rel=1e-3)

    weighted, senders = sender_blocks(frame, 10)
    weighted = weighted.repartition(5, "src", "block").persist()
    assert weighted.count() and senders.where("src = 0").first().blocks == 9
    ranks = senders.selectExpr("src account_id", "1.0D rank", "blocks").checkpoint()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = passed_on(ranks, weighted, small=False)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        weighted.unpersist()
    below_join = plan[plan.index("ShuffledHashJoin"):]
    assert below_join.index("InMemoryTableScan") < below_join.index("Exchange")


def test_filtered_rankings_keep_isolated_vertices(spark, tiny_dir):
    df = graph_jobs.filtered_graph_rankings(spark, tiny_dir)
    _, edges = run_sql(tiny_dir, "SELECT DISTINCT src, dst, amount FROM transfers")
    vertices = {e[0] for e in edges} | {e[1] for e in edges}
    kept = [(s, d) for s, d, a in edges if a > 100]
    expected = _dense_pagerank(kept, vertices)
    rows = {r.account_id: r for r in df.collect()}
    assert set(rows) == vertices
    for v in vertices:
        ind = sum(1 for _, d in kept if d == v)
        outd = sum(1 for s, _ in kept if s == v)
        assert (rows[v].in_degree, rows[v].out_degree, rows[v].degree) == (ind, outd, ind + outd)
        assert abs(rows[v].rank - expected[v]) <= 1e-3 * expected[v]


def test_every_section_of_the_transfer_graph_report(spark, tiny_dir):
    rows = graph_jobs.transfer_graph_report(spark, tiny_dir).collect()
    assert len(rows) == 40
    _, edges = run_sql(tiny_dir, "SELECT DISTINCT src, dst, amount FROM transfers")
    vertices = {e[0] for e in edges} | {e[1] for e in edges}
    for graph, kept in (("all", edges), ("over_100", [e for e in edges if e[2] > 100])):
        received, sent = Counter(e[1] for e in kept), Counter(e[0] for e in kept)
        top = {m: [(r.account_id, r.value) for r in sorted(rows, key=lambda r: r.rank) if (r.graph, r.measure) == (graph, m)]
               for m in ("in", "out", "degree", "pagerank")}
        for measure, n in (("in", received), ("out", sent), ("degree", received + sent)):
            expected = sorted(((v, float(n[v])) for v in vertices), key=lambda x: (-x[1], x[0]))[:5]
            assert top[measure] == expected, (graph, measure)
        ranks = _dense_pagerank([e[:2] for e in kept], vertices)
        for (account, value), best in zip(top["pagerank"], sorted(ranks.values(), reverse=True)):
            assert value == pytest.approx(ranks[account], rel=1e-3) == pytest.approx(best, rel=2e-3)


def test_measures_of_the_graph_report_read_stored_rankings(spark, tiny_dir, monkeypatch):
    """Equal ranks stand in for real ones; no measure may count degrees or rank accounts again."""
    from ledgerwise.operators import graph
    from pyspark.sql.functions import lit

    monkeypatch.setattr(graph, "pagerank", lambda vertices, edges: vertices.select("account_id", lit(1.0).alias("rank")))
    plan = graph_jobs.transfer_graph_report(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan


def test_subtract_rows_keeps_repeats(spark):
    from ledgerwise.operators.sets import subtract_rows

    a = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "v long")
    b = spark.createDataFrame([(2,)], "v long")
    assert sorted((r.v is None, r.v) for r in subtract_rows(a, b, "v").collect()) == [
        (False, 1), (False, 1), (True, None)]


def test_band_pairs_bound_is_inclusive(spark):
    from ledgerwise.operators.joins import age_band_pairs

    people = spark.createDataFrame(
        [(1, "a", "M", 30), (2, "b", "M", 18), (3, "c", "F", 25), (4, "d", "F", 45), (5, "e", "f", 25),
         (6, "g", "F", None)],
        "person_id long, name string, sex string, age int")
    got = [(r.m_id, r.f_id) for r in age_band_pairs(people).collect()]
    assert got == [(1, 3)]


def test_transfer_reciprocity_matches_sql(spark, sf_dir):
    check_against_sql(graph_jobs.transfer_reciprocity(spark, sf_dir), sf_dir,
                      load_sql(graph_jobs.__file__, "transfer_reciprocity"), rel=1e-9, abs_tol=1e-4,
                      context="transfer_reciprocity")
