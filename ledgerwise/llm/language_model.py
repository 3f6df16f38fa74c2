"""Log-likelihood of whole documents under a recurrent language model and a unigram baseline.

Word counts cover all training documents.  The most frequent words have their own place in the
network's output; all others share classes by their looks and are told apart by their counts.
Word classes and the network are learned from all training documents too: each task trains on its
own ones, and the weights are averaged after each round.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.components import stored
from ledgerwise.llm.recurrent import GatedNetwork
from ledgerwise.llm.words import blocks, hash_words, outline, word_ends

#: Words with an own output, and the most that share a class.
LISTED_WORDS, CLASS_WORDS, TOPICS = 2_000, 48, 8
#: Words whose counts every task holds (16 bytes each); rarer ones are joined.
HELD_WORDS = 400_000
#: Rounds over all training documents, parallel streams of a task, and tokens that it holds at a time.
ROUNDS, STREAMS, HELD_TOKENS = 2, 64, 1_000_000
#: Random directions that show which words share texts.
DIRECTIONS = 40

#: The token at the end of a text.
END = np.int64(-1)
_LENGTHS = np.array([4, 7, 10, 14])
LOOKS = 4 * (len(_LENGTHS) + 1)


def tokens(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: word hashes with an end after each text, looks, and where texts begin."""
    for _, held in blocks(texts):
        raw, starts, first = outline(held)
        ends = word_ends(raw)
        looks = np.searchsorted(_LENGTHS, ends - starts) * 4
        if len(starts):
            looks = looks + 2 * np.isin(raw[ends - 1], np.frombuffer(b".,;:!?", np.uint8)) + (np.maximum.reduceat(raw, starts) > 127)
        at = first[1:]
        yield (np.insert(hash_words(raw, starts).view(np.int64), at, END), np.insert(looks, at, 0),
               first + np.arange(len(first)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the distinct words of a few million at a time."""
    held, size = [], 0

    def counted():
        words, looks = (np.concatenate(x) for x in zip(*held))
        words, at, n = np.unique(words, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(looks[at].astype(np.int32)), pa.array(n)], ["word", "look", "n"])

    for batch in batches:
        for words, looks, _ in tokens(batch.column(0).to_pylist()):
            held.append((words, looks))
            size += len(words)
            if size > 3_000_000:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()


def _summed(parts: DataFrame, name: str) -> np.ndarray | None:
    """Sum of the arrays that tasks give as bytes, added up in tasks first; None if there are none."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in batch.column(0):
                part = np.frombuffer(part.as_py())
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    total = None
    for r in stored(parts, name).mapInArrow(add, "part binary").toLocalIterator():
        part = np.frombuffer(r["part"])
        total = part if total is None else total + part
    return total


def _directions(counts: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(0).normal(size=(len(counts), min(DIRECTIONS, len(counts)))))[0]


def _shared_texts(words: np.ndarray, counts: np.ndarray):
    """The matrix of how much words share texts, times random directions, over a task's texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, weight = np.argsort(words), 1 / np.sqrt(counts + 1)[:, None]
        directions = (weight * _directions(counts)).astype(np.float32)
        total = np.zeros(directions.shape)
        for batch in batches:
            for found, _, first in tokens(batch.column(0).to_pylist()):
                at = order[np.minimum(np.searchsorted(words[order], found), len(words) - 1)]
                for begin in range(0, len(first) - 1, 1_000):
                    part = first[begin:begin + 1_001]
                    own = np.flatnonzero(words[at[part[0]:part[-1]]] == found[part[0]:part[-1]]) + part[0]
                    seen = np.zeros((len(part) - 1, len(words)), np.float32)
                    seen[np.searchsorted(part, own, side="right") - 1, at[own]] = 1
                    total += seen.T @ (seen @ directions / (seen.sum(axis=1, keepdims=True) + 1))
        yield pa.RecordBatch.from_arrays([pa.array([(weight * total).tobytes()], pa.binary())], ["part"])
    return run


def _group_words(words: np.ndarray, counts: np.ndarray, shared: np.ndarray | None) -> list[np.ndarray]:
    """Words (most frequent first) in classes: those that share texts, then those of like frequency."""
    directions = _directions(counts)
    shared = np.zeros(directions.shape) if shared is None else shared.reshape(directions.shape)
    inner = directions.T @ shared
    size, axes = np.linalg.eigh((inner + inner.T) / 2)
    good = size > 1e-6 * max(size.max(), 1e-12)
    left, length, _ = np.linalg.svd(shared @ (axes[:, good] / np.sqrt(size[good])), full_matrices=False)
    place = (left * length)[:, :TOPICS] if good.any() else np.zeros((len(words), 1))
    place /= np.linalg.norm(place, axis=1, keepdims=True) + 1e-9
    centres = place[np.random.default_rng(0).permutation(len(words))[:TOPICS]]
    for _ in range(15):
        own = (place @ centres.T).argmax(axis=1)
        centres = np.array([place[own == c].mean(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))])
    found = [words[own == c] for c in range(len(centres))]
    return [group[i:i + CLASS_WORDS] for group in found for i in range(0, len(group), CLASS_WORDS)]


class Vocabulary:
    """What every task knows of the words: counts of frequent ones, and classes."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, groups: list[np.ndarray]):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        self.listed = len(groups)
        self.place = np.full(len(words), -1, np.int32)
        for c, group in enumerate(groups):
            self.place[np.searchsorted(self.words, group)] = c * CLASS_WORDS + np.arange(len(group))

    def look_up(self, words: np.ndarray, looks: np.ndarray):
        """Class, member and count of each word; the count is -1 where it isn't held."""
        if not len(self.words):
            return self.listed + looks, np.zeros_like(looks), np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        place = np.where(known, self.place[at], -1)
        return (np.where(place >= 0, place // CLASS_WORDS, self.listed + looks), np.where(place >= 0, place % CLASS_WORDS, 0),
                np.where(known, self.counts[at], -1))


def _train(shared):
    """Weights after training on a task's texts, times its tokens, and these tokens' number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, network = shared.value
        network, held, size, total = copy.deepcopy(network), [], 0, 0

        def learn():
            steps = -(-size // STREAMS)  # the last stream is filled up from the beginning
            network.train(*(np.resize(np.concatenate(x), steps * STREAMS).reshape(STREAMS, steps).T for x in zip(*held)), rounds=1)

        for batch in batches:
            for words, looks, _ in tokens(batch.column(0).to_pylist()):
                held.append(vocabulary.look_up(words, looks)[:2])
                size, total = size + len(words), total + len(words)
                if size >= HELD_TOKENS:
                    learn()
                    held, size = [], 0
        if size:
            learn()
        if total:
            part = np.concatenate([*(v.ravel() for v in network.p.values()), [1.0]]).astype(np.float64) * total
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary())], ["part"])
    return run


def _fit(vocabulary: Vocabulary, groups: list[np.ndarray], rare: np.ndarray, texts: DataFrame) -> GatedNetwork:
    network = GatedNetwork(len(groups) + LOOKS, len(groups), CLASS_WORDS)
    share = []
    for c, group in enumerate(groups):
        n = vocabulary.counts[np.searchsorted(vocabulary.words, group)]
        network.p["word_bias"][c] = -30
        network.p["word_bias"][c, :len(group)] = np.log(n / n.sum())
        share.append(n.sum())
    share = np.concatenate([share, rare])
    network.p["class_bias"][:] = np.log(share / share.sum())
    for _ in range(ROUNDS if groups else 0):
        shared = texts.sparkSession.sparkContext.broadcast((vocabulary, network))
        total = _summed(texts.mapInArrow(_train(shared), "part binary"), "trained-weights")
        network, at = copy.deepcopy(network), 0
        for k, v in network.p.items():
            network.p[k] = (total[at:at + v.size] / total[-1]).reshape(v.shape).astype(np.float32)
            at += v.size
    return network


def score_documents(docs: DataFrame, may_learn: Column) -> DataFrame:
    """Log10 probabilities of every whole text.

    Tokens are the words of :mod:`ledgerwise.llm.words` and one end.  Only rows for which ``may_learn``
    holds are learned from.  Returns one row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens
    that training texts hold), ``train_tokens``, ``base_score`` (unigrams with one added to each count,
    and one unseen word) and ``score`` (the recurrent model).  A null text counts as an empty one, which
    is its end alone.
    """
    learned = docs.where(may_learn)
    counts = learned.select("text").mapInArrow(_count, "word long, look int, n long")
    counts = stored(counts.groupBy("word").agg(F.first("look").alias("look"), F.sum("n").alias("n")), "word-counts")

    # The count from which words are held by every task.
    least, held = 1 << 62, 0
    for r in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        held += r["words"]
        if held > HELD_WORDS:
            break
        least = r["n"]
    frequent = counts.where(F.col("n") >= least).select("word", "n").toArrow()
    words, n = (frequent.column(i).to_numpy() for i in range(2))
    top = np.lexsort((words, -n))[:LISTED_WORDS]
    listed, often, texts = words[top], n[top], learned.select("text")
    groups = _group_words(listed, often, _summed(texts.mapInArrow(_shared_texts(listed, often), "part binary"), "shared-texts")) if len(listed) else []
    vocabulary = Vocabulary(words, n, groups)

    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    rare = np.ones(LOOKS)  # by look: count of all words without an own output, and distinct ones, and one unseen
    own = {int(w) for w in listed}
    looks = counts.groupBy("look").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    for r in looks:
        rare[r["look"]] += r["n"] + r["words"]
    if own:
        taken = counts.where(F.col("n") >= int(n[np.isin(words, listed)].min())).toArrow()
        mine = np.isin(taken.column("word").to_numpy(), listed)
        np.subtract.at(rare, taken.column("look").to_numpy()[mine], taken.column("n").to_numpy()[mine] + 1)
    network = _fit(vocabulary, groups, rare, texts)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, network, np.log10(rare)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, network, rare = shared.value
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            parts, sums, rest = [], [], []
            for words, looks, first in tokens(batch.column(1).to_pylist()):
                classes, members, n = vocabulary.look_up(words, looks)
                logs = np.log10(np.maximum(n, 0) + 1)
                by_count = classes >= vocabulary.listed
                told = np.where(by_count, logs - rare[looks], 0)
                at = first[:-1]
                sums += zip(np.diff(first), np.add.reduceat(n > 0, at, dtype=np.int64), np.add.reduceat(logs, at), np.add.reduceat(told, at))
                for a, b in zip(first, first[1:]):
                    parts.append((classes[a:b].astype(np.int16), members[a:b].astype(np.int8)))
                    rest.append(words[a:b][n[a:b] < 0])
            if not parts:
                continue
            size, known, logs, told = (np.array(x) for x in zip(*sums))
            told = told + network.score(parts) / np.log(10)
            ends = np.concatenate(([0], np.cumsum([len(x) for x in rest]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(number, number + len(parts))), batch.column(0), pa.array(size), pa.array(known), pa.array(logs),
                pa.array(told), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rest)))],
                ["row", "doc_id", "n_tokens", "known", "logs", "told", "rest"])
            number += len(parts)

    scored = stored(docs.select("doc_id", "text").mapInArrow(
        score, "row long, doc_id long, n_tokens long, known long, logs double, told double, rest array<long>"), "scored-documents")
    joined = (scored.select("row", F.explode("rest").alias("word")).join(counts.where(F.col("n") < least), "word")
              .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("extra")))
    more, extra = F.coalesce("more", F.lit(0)), F.coalesce("extra", F.lit(0.0))
    return scored.drop("rest").join(joined, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + more).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + extra - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("told") + extra).alias("score"))


def may_learn() -> Column:
    """Six sevenths of all documents; the rest is held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 7 != 2


def document_likelihoods(spark, data_dir: str) -> DataFrame:
    """Log-likelihood of every document, with the held-out documents marked."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_documents(docs, may_learn()).withColumn("held_out", ~may_learn())
