import os
import re

import numpy as np
import pytest

import corpus_pipeline
from ledgerwise.llm.pii import KINDS, document_personal_data, find_personal_data, find_spans, sanitise
from ledgerwise.session import work_root

# Addresses and numbers here are made up for the test.


def by_regex(text):
    """The patterns applied as they are stated."""
    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0

    def digits(s):
        return re.sub(r"[^0-9]", "", s)

    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)]
    found = [(m.start(), m.end(), k) for k, (rule, good) in enumerate(rules) for m in re.finditer(rule, text) if good(m[0])]
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_spans_equal_the_stated_patterns():
    rng = np.random.default_rng(5)
    parts = ["a@b.co", "x.y+z@mail", "@", "..", "@@", "1.2.3.4", "300.1.1.1", "1.2.3.4.5", "4111 1111-1111 1111", "4111111111111111",
             "+1 (555) 123-4567", "+", "12", " ", "é", "-", ".", "word", "\n", "a@b@c.de", "٣"]
    for _ in range(4000):
        text = "".join(rng.choice(parts, rng.integers(0, 9)))
        assert find_spans(text) == by_regex(text), repr(text)


def test_disclosing_terms_are_marked_beside_their_entity(spark):
    filler = "one of many common words that stand here all day long".split()
    rows = []
    for i in range(60):  # Zorbax always stands beside the same address, in different sentences
        words = [filler[(i * k) % 11] + (str(i) if k == 2 else "") for k in range(1, 7)]
        rows.append((i, " ".join(words[:3]) + (" Zorbax, jo@ex.com " if i < 6 else " ") + " ".join(words[3:])))
    rows += [(500, "the nurse met al@ex.com once"), (500, "the nurse met al@ex.com once"), (501, None), (502, ""), (None, "x 1.2.3.4")]
    docs = spark.createDataFrame([(*r, "n") for r in rows], "doc_id long, text string, spans string")
    got = find_personal_data(docs).collect()
    assert len(got) == len(rows)
    terms = {(r["doc_id"], docs_text[s["start"]:s["end"]]) for r in got for docs_text in [dict(rows).get(r["doc_id"])] for s in r["spans"]
             if s["kind"] == "term"}
    assert terms == {(i, "Zorbax,") for i in range(6)}
    clean = {r["doc_id"]: r for r in sanitise(docs).collect()}
    assert clean[500]["text"] == "the nurse met [EMAIL] once" and clean[None]["text"] == "x [IP]" and clean[500]["spans"] == "n"
    assert "Zorbax" not in clean[3]["text"] and clean[501]["text"] is None
    assert find_personal_data(docs.limit(0)).count() == 0


def marked_terms(spark, texts):
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [{texts[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"] if s["kind"] == "term"}
            for r in sorted(found, key=lambda r: r["doc_id"])]


def test_copies_do_not_hide_disclosing_terms(spark):
    texts = [f"note{i} by Zorbax, jo@ex.com today{i}" for i in range(3)] * 3
    assert marked_terms(spark, texts) == [{"Zorbax,", "by"}] * 9


def test_disclosing_terms_in_any_spelling(spark):
    names = ["Élodie", "Öztürk", "O'Brien", "A.4711", "(ΝΊΚΟΣ)", "name:"]
    texts = [f"{i}a{n} {i}b{n} {name}{'' if name == 'name:' else chr(160)}u{n}@ex.com" for n, name in enumerate(names) for i in range(3)]
    assert marked_terms(spark, texts) == [{name} for name in names for _ in range(3)]


def test_documents(spark, sf_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    for r in document_personal_data(spark, sf_dir).collect():
        want = by_regex(texts[r["doc_id"]] or "")
        assert [r[f"n_{k}"] for k in KINDS] == [sum(s[2] == i for s in want) for i in range(4)]
        assert [s for s in r["spans"].split(",") if s and not s.startswith("term")] == [f"{KINDS[k]}:{s}:{e}" for s, e, k in want]


def test_pipeline_stages(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    kept, ids = docs, [r["doc_id"] for r in docs.collect()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, tiny_dir), name)
        assert kept.columns == docs.columns
        now = [r["doc_id"] for r in kept.select("doc_id").collect()]
        assert set(now) <= set(ids) and len(now) == len(set(now)) > 0.4 * docs.count()
        ids = now
    packed = corpus_pipeline.pack_sequences(spark, kept, tiny_dir)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(ids)


def _odd_documents(spark):
    """Made-up documents with nulls and repeated rows, and columns named like those of the stages."""
    rows = [(1, "write to jo@ex.com about the quiet house by the river"), (2, None), (3, ""), (3, ""), (None, "a text without a number"),
            (4, "the same words stand here twice in all"), (4, "the same words stand here twice in all")]
    names = ["kept", "_", "a.b", "document", "others", "n", "c0", "spans", "score", "size", "lang", "source"]
    return spark.createDataFrame([(*row, *map(str, range(len(names)))) for row in rows],
                                 "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names))


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_on_odd_documents(spark, tiny_dir, name, stage):
    docs = _odd_documents(spark)
    found = stage(spark, docs, tiny_dir)
    ids = sorted(str(r["doc_id"]) for r in (found.where("start = 0") if name == "packing" else found).collect())
    if name == "near_copies":
        assert ids == ["1", "2", "3", "4", "None"]
    else:
        assert set(ids) == {"1", "2", "3", "4", "None"} and len(ids) == 7
    if name != "packing":
        assert found.columns == docs.columns
        assert all(r["kept"] == "0" and r["a.b"] == "2" for r in found.collect())
    assert stage(spark, docs.limit(0), tiny_dir).collect() == []


def test_stages_leave_only_the_tables_they_still_need(spark, tiny_dir):
    root, docs = work_root(spark), spark.read.parquet(f"{tiny_dir}/documents.parquet")
    for stage, needed in ((corpus_pipeline.drop_near_copies, {"shingle-summaries", "shingle-groups"}),
                          (corpus_pipeline.pack_sequences, {"cut-pieces"})):
        before = set(os.listdir(root))
        assert stage(spark, docs, tiny_dir).count() > 0
        assert {name.rsplit("-", 1)[0] for name in set(os.listdir(root)) - before} == needed
