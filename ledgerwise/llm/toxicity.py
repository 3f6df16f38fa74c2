"""Toxicity of whole texts by gradient-boosted trees over dense features.

The lexicon is learned too: word beginnings that toxic training texts hold far more often than
clean ones.  A text's features are rates per word or per character, so length alone decides
nothing.  Trees give a raw probability, which isotonic regression calibrates on training rows
that the trees have not seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from ledgerwise.llm.tokens import VISIBLE, PieceCache, text_rows

FEATURES = ("lexicon_rate", "lexicon_kinds", "lexicon_weight", "aimed_rate", "capital_rate", "shouted_rate",
            "exclaimed_rate", "sign_rate", "obfuscated_rate")

#: Addressing someone directly, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu toi ton ta tes vous votre vos tú "
                          "ti te tus usted ustedes vosotros".split())
#: Signs that stand for letters in disguised words.
LOOKALIKES = str.maketrans("013457@$!|", "oleastasil")
#: A hit counts as aimed at someone within so many words.
NEAR_WORDS = 4
#: Lengths of the word beginnings that may enter the lexicon.
STEM_LENGTHS = (4, 5, 6, 7)
LEXICON_SIZE = 5_000

_INNER_SIGN = re.compile(r"\w[@$!|*0-9.\-_]+\w")


def plain_word(piece: str) -> tuple[str, bool]:
    """The letters of a piece in lower case with disguises undone, and whether there were any."""
    word = piece.strip(".,;:!?\"'()[]{}<>«»¡¿-*_…").lower()
    if word.isalpha() or not any(c.isalpha() for c in word):
        return word, False
    return "".join(c for c in word.translate(LOOKALIKES) if c.isalpha()), bool(_INNER_SIGN.search(word))


def stems(word: str) -> list[str]:
    """The beginnings of a word that the lexicon can hold; a short word is its own."""
    return [word[:n] for n in STEM_LENGTHS if len(word) >= n] or [word]


def _stem_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for toxic, text in text_rows([batch]):
            found = {s for piece in set(VISIBLE.findall(text or "")) for s in stems(plain_word(piece)[0])} - {""}
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(list(found)), pa.array([toxic] * len(found), pa.int32())],
                                                 ["stem", "toxic"])


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Up to ``LEXICON_SIZE`` stems with their log odds for toxic texts."""
    n = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not n.get(0) or not n.get(1):
        return {}
    seen = labelled.select("toxic", "text").mapInArrow(_stem_sets, "stem string, toxic int").groupBy("stem").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    weight = F.log((F.col("bad") + 0.1) / n[1]) - F.log((F.col("good") + 0.1) / n[0])
    kept = (seen.where(F.col("bad") >= max(2, n[1] // 1000)).withColumn("weight", weight).where("weight > 2.5")
            .orderBy(F.desc(F.col("bad") * F.col("weight")), "stem").limit(LEXICON_SIZE))
    return {r["stem"]: r["weight"] for r in kept.collect()}


class PieceFeatures:
    """Numbers of each distinct piece, looked up by its row in a table that grows."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.table = np.zeros((1 << 16, 9), dtype=np.float32)
        self.size = 0
        self.cache = PieceCache(self._rows)

    def _rows(self, pieces: list[str]) -> range:
        if not self.cache:
            self.size = 0
        begin, self.size = self.size, self.size + len(pieces)
        while self.size > len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        for i, piece in enumerate(pieces, begin):
            word, disguised = plain_word(piece)
            weight = max((self.lexicon.get(s, 0.0) for s in stems(word)), default=0.0)
            letters = sum(map(str.isalpha, piece))
            capitals = letters - sum(map(str.islower, piece)) if not piece.islower() else 0
            self.table[i] = (weight > 0, weight, word in SECOND_PERSON, letters, capitals, letters > 2 and capitals == letters,
                             piece.count("!"), len(piece) - letters, disguised)
        return range(begin, self.size)

    def of(self, text: str) -> list[float]:
        pieces = VISIBLE.findall(text)
        if not pieces:
            return [0.0] * len(FEATURES)
        rows = np.fromiter(self.cache.of(pieces), dtype=np.int64, count=len(pieces))
        own = self.table[rows]
        hit, weight, _, letters, capitals, shouted, exclaimed, signs, disguised = own.sum(axis=0, dtype=np.float64).tolist()
        aimed = 0
        if hit:
            at, you = np.flatnonzero(own[:, 0]), np.flatnonzero(own[:, 2])
            place = np.searchsorted(you, at)
            far = np.full(len(at), NEAR_WORDS + 1)
            for side in (place - 1, place):
                good = (side >= 0) & (side < len(you))
                far[good] = np.minimum(far[good], abs(you[side[good]] - at[good]))
            aimed = int((far <= NEAR_WORDS).sum())
        n, size = len(pieces), letters + signs
        kinds = len(np.unique(rows[own[:, 0] > 0])) if hit else 0
        return [hit / n, kinds, weight / hit if hit else 0.0, aimed / n, capitals / max(letters, 1), shouted / n,
                exclaimed / size, signs / size, disguised / n]


def with_features(docs: DataFrame, lexicon: dict[str, float], keep_text: bool = False) -> DataFrame:
    """``docs`` (a column ``text``, and ``row`` that is passed on) with an array of ``FEATURES``.

    The text itself is passed on only if asked for, and goes to the Python workers once."""
    docs = docs.select("row", "text")
    out = StructType([field for field in docs.schema if keep_text or field.name == "row"])
    out = out.add("features", ArrayType(DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = PieceFeatures(lexicon)
        try:
            for batch in batches:
                found = [features.of(text.as_py() or "") for text in batch.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:len(out) - 1], pa.array(found, pa.list_(pa.float64()))], out.names)
        finally:
            features.cache = None  # it refers back to its owner, so the worker would keep both after the task

    return docs.mapInArrow(run, out)


def score_toxicity(docs: DataFrame, labels: DataFrame, may_learn: Column, keep: tuple[str, ...] = ("doc_id",),
                   sample: int = 6_000) -> DataFrame:
    """Score every whole text from 0 to 1; higher is likelier toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values and null are ignored, and a
    repeated document counts as toxic if any of its rows says so).  Only labelled documents for
    which ``may_learn`` (a condition on ``doc_id``) holds are learned from: at most ``sample`` of
    each class, chosen by a hash of the id.  Returns the columns ``keep`` of each row of ``docs``
    with ``score`` and ``predicted`` (1 from 0.5 on).  A null or empty text has all rates zero.
    Without labels of both classes every score is 0.
    """
    with_text = "text" in keep
    rows = docs.select(F.struct(*(c for c in keep if c != "text")).alias("row"), "text")
    kept = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in keep]
    known = labels.where(may_learn & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 0").orderBy(order, "doc_id").limit(sample).unionByName(
        known.where("toxic = 1").orderBy(order, "doc_id").limit(sample))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    lexicon = learn_lexicon(labelled)
    if not lexicon:
        return rows.select(*kept, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))

    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="vector")

    def vectors(df: DataFrame, keep_text: bool = False) -> DataFrame:
        found = with_features(df, lexicon, keep_text)
        rates = (F.col("features")[i].alias(f) for i, f in enumerate(FEATURES))
        return vector.transform(found.select(*found.columns[:-1], *rates))

    training = vectors(labelled.select(F.struct("doc_id", "toxic").alias("row"), "text"))
    training = training.select("row.*", "vector").withColumn("toxic", F.col("toxic").cast("double")).coalesce(8).persist()
    part = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(4))
    trees = GBTClassifier(featuresCol="vector", labelCol="toxic", maxDepth=3, maxIter=12, stepSize=0.3, seed=1).fit(
        training.where(part > 0))
    raw = vector_to_array("probability")[1]
    calibration = trees.transform(training.where(part == 0)).select(raw.alias("raw"), "toxic")
    curve = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score")
    curve = curve.fit(calibration) if calibration.take(1) else None
    training.unpersist()

    scored = vectors(rows, with_text)
    scored = trees.transform(scored).select(*(c for c in ("row", "text") if c in scored.columns), raw.alias("raw"))
    scored = curve.transform(scored) if curve else scored.withColumnRenamed("raw", "score")
    return scored.select(*kept, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def may_learn() -> Column:
    """Four fifths of all documents; the rest is held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 != 0


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the held-out documents marked."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return score_toxicity(docs, labels, may_learn()).select("doc_id", (~may_learn()).alias("held_out"), "score", "predicted")
