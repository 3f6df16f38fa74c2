"""Near copies among embeddings by sorted projection passes.

Each pass sorts all vectors by the sides of 63 random hyperplanes that they lie on, so that close
vectors tend to stand close together, and compares each with the next ones in a bounded window.
Every hyperplane goes through the middle of the vectors that it divides, so that it halves them
also where many point in a similar direction.  The number of passes follows from how crowded the
surroundings of the vectors are found to be.  Verified pairs of all passes are
united; links inside the united groups are then counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.components import components, local_roots, stored
from ledgerwise.llm.nearest import matrix, usable

#: Neighbours in sorted order that a vector is compared with.
WINDOW = 256
#: Chance that a pair just at the threshold is missed by all passes, about.
MISS = 0.001
#: Vectors that show where they crowd, at most, and how many of them a cell of close ones has on average.
SAMPLE, CELL_ROWS = 8_192, 32
#: Pairs and passes that the number of passes is measured with, and the fewest passes.
TRIED, TRIAL_PASSES, LEAST_PASSES = 1_000, 16, 4
#: Vectors of a group that one task compares with as many others.
BLOCK_ROWS = 2_000


def unit(vectors: np.ndarray) -> np.ndarray:
    scale = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / scale
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


class Pass:
    """Random hyperplanes, each moved to the mean of the vectors that agree on all planes before it.

    A sample shows these means for the first planes; the others go through the mean of the last cell."""

    def __init__(self, seed: int, sample: np.ndarray):
        self.seed = seed
        planes = self.planes(sample.shape[1])
        depth = max(0, int(np.log2(max(len(sample), 1) / CELL_ROWS)))
        cell, mean = np.zeros(len(sample), np.int64), sample.mean(axis=0, keepdims=True)
        self.means, self.sizes, self.borders = [mean], [np.array([len(sample)])], []
        for level in range(depth):
            self.borders.append(mean @ planes[:, level])
            cell = 2 * cell + (sample @ planes[:, level] > self.borders[-1][cell])
            size, order, mean = np.bincount(cell, minlength=2 << level), np.argsort(cell, kind="stable"), np.repeat(mean, 2, axis=0)
            held = np.flatnonzero(size)
            mean[held] = np.add.reduceat(sample[order], (np.cumsum(size) - size)[held]) / size[held, None]
            self.means.append(mean)
            self.sizes.append(size)
        self.rest = (mean @ planes[:, depth:]).astype(np.float32)

    def planes(self, dim: int) -> np.ndarray:
        return np.random.default_rng(self.seed).normal(size=(dim, 63))

    def routing(self) -> Pass:
        """This pass without what only :meth:`meets` needs."""
        self.means = self.sizes = None
        return self

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        at, cell = vectors @ self.planes(vectors.shape[1]), np.zeros(len(vectors), np.int64)
        for level, border in enumerate(self.borders):
            cell = 2 * cell + (at[:, level] > border[cell])
        left = 63 - len(self.borders)
        return (cell << left) + (at[:, len(self.borders):] > self.rest[cell]) @ (1 << np.arange(left - 1, -1, -1, dtype=np.int64))

    def meets(self, a: np.ndarray, b: np.ndarray, rows: int) -> np.ndarray:
        """Chance that the planes that narrow ``rows`` vectors down to a window leave each pair together."""
        at, cell, chance = a @ self.planes(a.shape[1]), np.zeros(len(a), np.int64), np.ones(len(a))
        for level, (mean, size) in enumerate(zip(self.means, self.sizes)):
            x, y = a - mean[cell], b - mean[cell]
            cosine = (x * y).sum(axis=1) / np.maximum(np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1), 1e-12)
            planes = np.maximum(np.log2(np.maximum(size[cell], 1) * rows / self.sizes[0][0] / WINDOW), 0)
            if level < len(self.borders):
                planes = np.minimum(planes, 1)
            chance *= (1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi) ** planes
            if level < len(self.borders):
                cell = 2 * cell + (at[:, level] > self.borders[level][cell])
        return chance


def passes_needed(sample: np.ndarray, rows: int, cosine: float) -> int:
    """Passes after which a pair just at the threshold has been missed with a chance of ``MISS``, also in
    the most crowded surroundings that the sample shows.

    The pairs tried reach from a vector towards the closest one that it does not link with.  A tenth
    is taken off for windows that end with their partition."""
    own = sample[:TRIED]
    to = own @ sample.T
    to[to >= cosine] = -np.inf
    own, to = own[np.isfinite(to).any(axis=1)], to[np.isfinite(to).any(axis=1)]
    if not len(own):
        return LEAST_PASSES
    other = sample[to.argmax(axis=1)] - to.max(axis=1)[:, None] * own
    other = cosine * own + (1 - cosine ** 2) ** 0.5 * other / np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-12)
    meets = 0.9 * np.mean([Pass(i, sample).meets(own, other, rows) for i in range(TRIAL_PASSES)], axis=0)
    return max(LEAST_PASSES, int(np.ceil(np.log(MISS) / np.log(1 - np.quantile(meets, 0.01)))))


def _keys(passes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own = unit(matrix(batch.column(1)))
            for i, each in enumerate(passes.value):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), i, np.int32)), pa.array(each.keys(own)), *batch.columns],
                                                 ["pass", "key", "vec_id", "embedding"])
    return run


def _windows(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, own, turn = np.zeros(0, np.int64), None, None
        for batch in batches:
            for begin in range(0, batch.num_rows, 4 * WINDOW):
                part = batch.slice(begin, 4 * WINDOW)
                fresh, old = unit(matrix(part.column(3))), len(ids)
                ids = np.concatenate([ids, part.column(2).to_numpy()])
                own = fresh if own is None else np.concatenate([own, fresh])
                now = part.column(0).to_numpy()
                turn = now if turn is None else np.concatenate([turn, now])
                a, b = np.nonzero(own[old:] @ own.T >= cosine)
                a = a + old
                good = (b < a) & (a - b <= WINDOW) & (turn[a] == turn[b])
                root = local_roots(len(ids), a[good], b[good])
                moved = np.flatnonzero(root != np.arange(len(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])
                ids, own, turn = ids[-WINDOW:], own[-WINDOW:], turn[-WINDOW:]
    return run


def _count_links(cosine: float):
    """Links between outer members (of one block) and all members (of another)."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        outer, every = rows[rows["asks"]], rows[~rows["asks"]]
        if not len(outer) or not len(every):
            return pd.DataFrame({"vec_id": pd.Series(dtype="int64"), "n": pd.Series(dtype="int64")})
        hit = unit(np.stack(outer["embedding"]).astype(float)) @ unit(np.stack(every["embedding"]).astype(float)).T >= cosine
        hit &= outer["vec_id"].to_numpy()[:, None] != every["vec_id"].to_numpy()
        inner = every["inner"].to_numpy()
        return pd.DataFrame({"vec_id": np.concatenate([outer["vec_id"], every["vec_id"][inner]]), "n": np.concatenate(
            [hit @ every["copies"].to_numpy(), outer["copies"].to_numpy() @ hit[:, inner]])})
    return run


def exact_links(members: DataFrame, cosine: float, dim: int) -> DataFrame:
    """``vec_id``, ``n``: the links of each member to other members of its component.

    Members within half the threshold's angle of the component's mean direction all link with each
    other, so they are counted without being compared; only the others are compared, in blocks."""
    vector = F.col("embedding")
    size = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    centre = members.groupBy("component").agg(F.array(*(F.avg(vector[i] / size) for i in range(dim))).alias("centre"))
    dot = F.aggregate(F.zip_with(vector, "centre", lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + x)
    length = F.sqrt(F.aggregate("centre", F.lit(0.0), lambda s, x: s + x * x))
    half = float(np.cos(np.arccos(cosine) / 2)) + 1e-9
    members = members.join(centre, "component").withColumn("inner", F.coalesce(dot / size / length >= half, F.lit(False))).drop("centre")
    members = stored(members, "linked-vectors")
    group = members.groupBy("component").agg(
        F.sum(F.when(F.col("inner"), F.col("copies")).otherwise(0)).alias("inside"),
        F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"), F.ceil(F.count_if(~F.col("inner")) / BLOCK_ROWS).alias("turns"))
    every = members.join(group, "component")
    sure = every.where("inner").select("vec_id", (F.col("inside") - F.col("copies")).alias("n"))
    every = every.where("turns > 0")
    block, turn = F.pmod(F.xxhash64("vec_id"), "blocks"), F.pmod(F.xxhash64("vec_id"), "turns")
    columns = ["component", "vec_id", "embedding", "copies", "inner"]
    asked = every.select(*columns, F.lit(False).alias("asks"), block.alias("block"), F.explode(F.expr("sequence(0, turns - 1)")).alias("turn"))
    asks = every.where("NOT inner").select(*columns, F.lit(True).alias("asks"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), turn.alias("turn"))
    compared = asked.unionByName(asks).groupBy("component", "block", "turn").applyInPandas(_count_links(cosine), "vec_id long, n long")
    return sure.unionByName(compared).groupBy("vec_id").agg(F.sum("n").alias("n"))


def near_copies(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Group vectors that a chain of links connects; two link at a cosine of at least ``cosine``.

    ``vectors`` has ``vec_id`` and ``embedding``, all of one length; other columns are ignored.  Returns
    one row per input row: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest ``vec_id`` reachable) and ``kept``.  Vectors that are null, zero or hold null or non-finite
    components link with nothing.  Equal vectors are compared once.  Rows without ``vec_id`` take no part.
    """
    every = vectors.select("vec_id", "embedding")
    rows = every.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    distinct = stored(rows.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                      .select("vec_id", "embedding", "copies"), "distinct-vectors")
    n, dim = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    kind = distinct.schema["embedding"].dataType.simpleString()
    sample = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow().column(0).combine_chunks()
    sample = unit(matrix(sample)) if n else np.zeros((0, 1))
    passes = [Pass(i, sample).routing() for i in range(passes_needed(sample, n, cosine))] if n else []
    keyed = distinct.select("vec_id", "embedding").mapInArrow(
        _keys(distinct.sparkSession.sparkContext.broadcast(passes)), f"pass int, key long, vec_id long, embedding {kind}")
    keyed = keyed.repartitionByRange("pass", "key", "vec_id").sortWithinPartitions("pass", "key", "vec_id")
    found = components(keyed.mapInArrow(_windows(cosine), "a long, b long"), "vector-components")
    members = distinct.join(found.withColumnRenamed("node", "vec_id"), "vec_id")
    links = exact_links(members, cosine, dim)
    groups = (distinct.join(found.withColumnRenamed("node", "vec_id"), "vec_id", "left").join(links, "vec_id", "left")
              .select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component_id")))
    able = F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    linked = every.where(able).join(groups, "embedding").select("vec_id", "n_links", "component_id")
    alone = every.where(~able).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.equal_null("vec_id", "component_id"))


def embedding_copies(spark, data_dir: str) -> DataFrame:
    """Near copies among all embeddings."""
    return near_copies(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
