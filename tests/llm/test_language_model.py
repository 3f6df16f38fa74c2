from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwise.llm.language_model import LOOKS, Vocabulary, _summed, _train, document_likelihoods, score_documents
from ledgerwise.llm.recurrent import GatedNetwork


def words(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split() + [None]


def check_base(rows, texts, held_out):
    count = Counter(w for i, t in texts if not held_out(i) for w in words(t))
    total = sum(count.values())
    want = {}
    for i, t in texts:
        own = words(t)
        want[i] = (len(own), sum(count[w] > 0 for w in own), total, sum(log10((count[w] + 1) / (total + len(count) + 1)) for w in own))
    assert len(rows) == len(texts)
    for r in rows:
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == want[r["doc_id"]][:3]
        assert r["base_score"] == pytest.approx(want[r["doc_id"]][3], rel=1e-9) and r["score"] < 0


def test_documents(spark, sf_dir):
    rows = document_likelihoods(spark, sf_dir).collect()
    held = {r["doc_id"]: r["held_out"] for r in rows}
    texts = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    check_base(rows, texts, held.get)
    held = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in held) > 0.97 * sum(r["base_score"] for r in held)  # closer to zero


def test_odd_rows(spark):
    rows = [(i, f"the cat number{i} sat. " * (i % 5), 1.0) for i in range(60)] + [(90, None, 1.0), (91, "", 1.0), (92, "é " * 5000, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    check_base(score_documents(docs, F.col("doc_id") < 50).collect(), [r[:2] for r in rows], lambda i: i >= 50)
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0
    alone = score_documents(docs, F.lit(False)).collect()
    assert len(alone) == len(rows) and all(r["train_tokens"] == r["n_known"] == 0 for r in alone)


def test_every_training_document_is_learned_from(spark):
    rng = np.random.default_rng(0)
    seen = spark.createDataFrame([(i, " ".join(f"w{x}" for x in rng.integers(0, 50, 20))) for i in range(3000)], "doc_id long, text string")
    parts = _summed(seen.select("text").repartition(5).mapInArrow(_train(spark.sparkContext.broadcast(
        (Vocabulary(np.zeros(0, np.int64), np.zeros(0, np.int64), []), GatedNetwork(LOOKS, 0, 48)))), "part binary"), "test-weights")
    assert parts[-1] == 3000 * 21


def test_probabilities_sum_to_one_and_gradients_are_right():
    rng = np.random.default_rng(0)
    net = GatedNetwork(5, 2, 3, hidden=4)
    net.p = {k: v.astype(np.float64) + 0.3 * rng.normal(size=v.shape) for k, v in net.p.items()}
    state = rng.normal(size=(1, 4))
    each = [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (1, 2), (2, 0), (3, 0), (4, 0)]
    assert sum(np.exp(net.log_probability(state, np.array([c]), np.array([m])))[0] for c, m in each) == pytest.approx(1)

    classes, members = rng.integers(0, 5, (6, 3)), rng.integers(0, 3, (6, 3))
    inputs = np.concatenate([np.full((1, 3), net.start), classes[:-1]])

    def loss():
        states, _ = net.states(inputs, np.zeros((3, 4)))
        return -net.log_probability(states.reshape(-1, 4).astype(float), classes.ravel(), members.ravel()).sum() / 3

    states, trace = net.states(inputs, np.zeros((3, 4)))
    slopes = net._slopes(inputs, states, trace, classes, members)
    for name, slope in slopes.items():
        at = tuple(rng.integers(0, n) for n in slope.shape)
        kept = net.p[name][at]
        net.p[name][at] = kept + 1e-3
        up = loss()
        net.p[name][at] = kept - 1e-3
        down = loss()
        net.p[name][at] = kept
        assert slope[at] == pytest.approx((up - down) / 2e-3, abs=2e-3), name


def test_windows_carry_the_state():
    net, rng = GatedNetwork(6, 2, 4), np.random.default_rng(1)
    texts = [(rng.integers(0, 6, n), rng.integers(0, 4, n)) for n in (1, 200, 64, 65, 7)]
    assert net.score(texts, window=8, together=2) == pytest.approx(net.score(texts, window=1000), rel=1e-5)
