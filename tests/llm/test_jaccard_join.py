import numpy as np
import pytest

from ledgerwise.llm import jaccard_join
from ledgerwise.llm.components import components
from ledgerwise.llm.jaccard_join import jaccard_components


def brute_force(docs, n, percent):
    sets = []
    for _, text in docs:
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(docs))


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_components_equal_brute_force(spark, n, percent):
    rng = np.random.default_rng(1)
    docs = []
    for length in (4, 9, 11, 12, 13, 25, 60, 61, 150, 400, 3000):
        base = [f"w{x}" for x in rng.integers(0, 5000, length)]
        for copy in range(9):  # from equal to far
            words = list(base)
            for at in rng.integers(0, length, copy * length // 120 + (copy % 3)):
                words[at] = f"x{rng.integers(0, 10**6)}"
            docs.append((len(docs) * 3 + 5, " ".join(words)))
    docs += [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (900, "ONE"), (901, "one two"), (902, "a a a a a a"),
             (903, "a  a\ta a a"), (904, docs[20][1]), (905, docs[20][1])]
    order = rng.permutation(len(docs))
    frame = spark.createDataFrame([(*docs[i], "extra") for i in order], "doc_id long, text string, key string")
    got = sorted(map(tuple, jaccard_components(frame, n, percent).collect()))
    assert got == brute_force(docs, n, percent)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert jaccard_components(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (7, "other words than these here now"), (None, None)]
    got = [tuple(r) for r in jaccard_components(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(got, key=str) == sorted([(None, 2, 7), (7, 2, 7), (7, 2, 7), (7, 2, 7), (None, 0, None)], key=str)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 400), (5, 5), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(201)}, 400: 400, 500: 400}


def test_unrelated_short_texts_share_no_tokens(spark):
    rng = np.random.default_rng(3)
    docs = [(i, " ".join(f"w{x}" for x in rng.integers(0, 5000, 6 + i % 12))) for i in range(3000)]
    assert jaccard_join._shared_tokens(spark.createDataFrame(docs, "doc_id long, text string"), 5, 80).count() == 0


def test_many_changed_copies_in_parts_of_a_group(spark, monkeypatch):
    """Copies of one text with more and more words changed, beside texts that share half of it."""
    monkeypatch.setattr(jaccard_join, "GROUP_SHINGLES", 1500)
    rng = np.random.default_rng(4)
    base = [f"w{x}" for x in rng.integers(0, 5000, 100)]
    docs = []
    for i in range(260):
        words = list(base)
        for at in rng.integers(0, 100, i % 6):
            words[at] = f"x{rng.integers(0, 10**6)}"
        if i % 5 == 4:
            words[50:] = [f"y{i % 20}-{at}" for at in range(50)]
        docs.append((i, " ".join(words)))
    docs = docs[1:]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(map(tuple, jaccard_components(frame, 5, 80).collect())) == brute_force(docs, 5, 80)


def test_changed_copies_too_far_apart_open_no_groups(spark, monkeypatch):
    """Copies that agree on many cells, yet each with more shingles of its own than a link allows."""
    opened, openings = [], jaccard_join._openings
    monkeypatch.setattr(jaccard_join, "GROUP_SHINGLES", 1500)
    monkeypatch.setattr(jaccard_join, "_openings", lambda tokens: opened.append(openings(tokens).count()) or openings(tokens))
    base = [f"w{at}" for at in range(150)]
    docs = []
    for i in range(120):
        words = list(base)
        for at in range(i % 15, 150, 20):  # 7 or 8 words, each in 5 shingles
            words[at] = f"x{i}-{at}"
        docs.append((i, " ".join(words)))
    got = jaccard_components(spark.createDataFrame(docs, "doc_id long, text string"), 5, 80).collect()
    assert sorted(map(tuple, got)) == brute_force(docs, 5, 80)
    assert opened == [0]
