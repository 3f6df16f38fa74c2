from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from ledgerwise.llm.manifest import build_manifest, fold, record_digest, siblings


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*fields):
    return h(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(nodes):
    """Root of some leaves, and the siblings of each leaf from the leaf up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place - place % 8
            paths[i] += nodes[run:place] + nodes[place + 1:run + 8]
        at = [place // 8 for place in at]
        nodes = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def test_proofs_equal_a_tree_built_by_hand(spark):
    rows, sizes = [], {None: 3, "": 1, "de": 9, "en": 1300, "fr": 64, "sw": 65, "é": 8, "z": 512}
    for lang, size in sizes.items():
        rows += [(len(rows) * 7 % 9001 - 40, lang, None if i % 5 == 0 else f"Text {i} é") for i in range(size)]
    rows += [(7, "de", "twice"), (7, "de", "twice"), (None, "de", "no number")]
    groups = defaultdict(list)
    for doc_id, lang, text in rows:
        groups[lang].append((doc_id is not None, doc_id or 0, leaf_of(doc_id, text)))
    subtrees = {lang: tree([leaf for *_, leaf in sorted(group)]) for lang, group in groups.items()}
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    root, above = tree([subtrees[lang][0] for lang in order])
    expected = sorted(
        (leaf, subtrees[lang][0], h(*path, *above[order.index(lang)]))
        for lang, group in groups.items() for (*_, leaf), path in zip(sorted(group), subtrees[lang][1]))

    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    manifest = build_manifest(docs, record_digest(F.col("doc_id"), F.col("text")), "doc_id", "lang", {"text": F.col("text")})
    assert manifest.root() == root
    found = manifest.proofs().select("leaf", "subroot", F.sha2(siblings(F.col("steps")), 256), "root", "text",
                                     fold(F.col("leaf"), F.col("steps")), fold(F.sha2("leaf", 256), F.col("steps"))).collect()
    assert sorted(tuple(r[:3]) for r in found) == expected
    assert all(r[3] == r[5] == root != r[6] for r in found)
    assert sorted(str(r.text) for r in found) == sorted(str(text) for *_, text in rows)


def test_a_lone_record_is_the_root_and_no_records_have_none(spark):
    docs = spark.createDataFrame([(1, None, "a")], "doc_id long, lang string, text string")
    leaf = record_digest(F.col("text"))
    lone = build_manifest(docs, leaf, "doc_id", "lang")
    assert [tuple(r) for r in lone.proofs().select("leaf", "subroot", "root", F.size("steps")).collect()] == [(h("1:a"),) * 3 + (0,)]
    empty = build_manifest(docs.limit(0), leaf, "doc_id", "lang")
    assert empty.root() is None and empty.proofs().collect() == []
