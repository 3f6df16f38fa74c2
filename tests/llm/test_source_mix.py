import random
from collections import defaultdict

import pytest

from ledgerwise.llm.source_mix import mix_sources, source_targets


def targets_by_hand(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Hand out by weight, cut off, and hand out again until nothing is cut off."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    budget, full = share * sum(sizes.values()), set()
    while True:
        left = budget - sum(most * sizes[s] for s in full)
        by_weight = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / by_weight for s in order}
        over = {s for s in order if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {name: rng.choice([0, 5, 40, 300, 9000]) for name in ["b", "a", None, "é", "Z", "", "aa", "c"][:rng.randrange(2, 9)]} | {"x": 70}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(table, (3, 1, 2), 1.5, 2.0).collect()}
    assert found == pytest.approx(targets_by_hand(sizes))
    equal = spark.createDataFrame([("a", 40), ("b", 40), ("c", 40)], "source string, source_size long")
    assert [r.target for r in source_targets(equal, (1,), 1.4, 2.0).collect()] == pytest.approx([56] * 3)


def test_mix_meets_its_targets_and_can_be_repeated(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice("aaaaaabbc") if i % 40 else None, " ".join(["w"] * rng.randrange(60))) for i in range(4000)]
    rows += [(None, "b", "no number"), (5, "a", "twice twice"), (5, "a", "twice twice"), (4001, "a", None), (4002, "d", "w\t\n" * 30000)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, source string, text string, size int")
    found = mix_sources(docs).collect()
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert 0 <= r.taken <= 2 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(found) == len(rows) and sizes["d"] == 30000
    assert target == pytest.approx(targets_by_hand(sizes))
    assert taken == pytest.approx(target, abs=1)
    assert all(r.source_size == sizes[r.source] for r in found)
    for source in "abd":
        epochs = int(target[source] // sizes[source])
        partly = [r for r in found if r.source == source and r.taken not in (epochs * r["size"], (epochs + 1) * r["size"])]
        assert len(partly) <= 1


def test_better_documents_are_taken_more_often(spark):
    docs = spark.range(6000).selectExpr("id doc_id", "if(id < 3000, 'a', 'b') source", "'one two three' text")
    good = spark.range(0, 6000, 2).selectExpr("id doc_id", "4.0 weight")
    found = mix_sources(docs, weights=(1,), share=1.4, quality=good).collect()
    more = [sum(r.taken > 3 for r in found if r.doc_id % 2 == odd) for odd in (0, 1)]
    assert more[0] > 2 * more[1] > 200


def test_no_documents(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []
