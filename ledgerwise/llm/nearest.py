"""Approximate nearest neighbours through balanced posting lists.

Vectors lie in lists around centroids; a vector near a border lies in several.  A graph over the
centroids, small enough for every task's memory, is searched for the lists near a vector: it is
walked outwards from the closest centroid found, as far as a ratio to that centroid's distance.
The ratio for queries is measured on the sample that the centroids come from.  Where the lists
within it hold too few vectors, as around a vector far from all others, it counts from the distance
at which they hold enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.components import stored

#: Vectors that the centroids are fitted on, at most.
SAMPLE = 20_000
#: Vectors of a list on average, and lists at most; longer lists are searched in blocks.
LIST_ROWS, MOST_LISTS, BLOCK_ROWS = 500, 4_096, 4_096
#: Lists that hold a vector at most, and how much farther than the closest the others may be.
COPIES, BORDER = 3, 1.04
#: Links of each centroid in the graph.
LINKS = 16
#: Lists searched for a query hold this many vectors for each neighbour wanted, at least.
ROOM = 4
#: Rows of the sample that are compared with all centroids at once.
SAMPLE_BLOCK = 1_024


def usable(vector: Column) -> Column:
    """Not null, not zero, and without null, NaN or infinite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def in_blocks(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (rows[begin:begin + SAMPLE_BLOCK] for begin in range(0, len(rows), SAMPLE_BLOCK))


class Centroids:
    """Centroids of lists of similar length, and the graph that finds those near a vector."""

    def __init__(self, sample: np.ndarray, lists: int, rounds: int = 12):
        rng = np.random.default_rng(0)
        lists = max(1, min(lists, len(np.unique(sample, axis=0))))
        self.at = np.unique(sample, axis=0)[rng.permutation(len(np.unique(sample, axis=0)))[:lists]].copy()
        self.held = None
        price = np.zeros(lists)
        for _ in range(rounds):  # a long list becomes dear, so that lengths even out
            own, total = [], 0.0
            for part in in_blocks(sample):
                distance = squared(part, self.at)
                total += distance.sum()
                own.append((distance + price).argmin(1))
            own = np.concatenate(own)
            size = np.bincount(own, minlength=lists)
            sums = np.zeros_like(self.at)
            np.add.at(sums, own, sample)
            self.at[size > 0] = sums[size > 0] / size[size > 0, None]
            price += 0.02 * total / (len(sample) * lists) * np.clip(size * lists / len(sample) - 1, -1, 1)
        near = np.concatenate([squared(part, self.at).argsort(1)[:, 1:LINKS // 2 + 1] for part in in_blocks(self.at)])
        far = rng.integers(0, lists, (lists, LINKS // 2))  # keep the graph connected
        ring = (np.arange(lists)[:, None] + 1) % lists
        self.links = np.concatenate([near, far, ring], axis=1)

    def search(self, vectors: np.ndarray, ratio: float) -> np.ndarray:
        """Distances to the centroids reached; infinite for those beyond ``ratio`` times the closest."""
        n, rows = len(vectors), np.arange(len(vectors))
        seen = np.full((n, len(self.at)), np.inf)
        done = np.zeros(seen.shape, dtype=bool)
        entry = np.arange(0, len(self.at), max(1, len(self.at) // 8))
        seen[:, entry] = np.sqrt(squared(vectors, self.at[entry]))
        while len(rows):
            open_ = np.where(done[rows], np.inf, seen[rows])
            best = open_.argmin(1)
            going = open_[np.arange(len(rows)), best] <= ratio * seen[rows].min(1) + 1e-12
            rows, best = rows[going], best[going]
            done[rows, best] = True
            beside = self.links[best]
            seen[rows[:, None], beside] = np.sqrt(((vectors[rows][:, None] - self.at[beside]) ** 2).sum(2))
        seen[seen > ratio * seen.min(1, keepdims=True) + 1e-12] = np.inf
        return seen

    def search_enough(self, vectors: np.ndarray, ratio: float, least: int) -> np.ndarray:
        """Like :meth:`search`, but the lists reached hold ``least`` vectors together, or are all lists.

        ``held`` says how many each list holds."""
        seen = self.search(vectors, ratio)
        short = np.flatnonzero(np.isfinite(seen) @ self.held < least)
        if len(short):
            distance = np.sqrt(squared(vectors[short], self.at))
            order = distance.argsort(1)
            enough = np.minimum((self.held[order].cumsum(1) < least).sum(1), len(self.at) - 1)
            rows = np.arange(len(short))
            limit = distance[rows, order[rows, enough]] * max(ratio, 1) * (1 + 1e-9)
            seen[short] = np.where(distance <= limit[:, None], distance, np.inf)
        return seen

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """The lists that hold each vector, -1 where there are fewer than ``COPIES``."""
        seen = self.search(vectors, BORDER)
        order = np.argsort(seen, axis=1)[:, :COPIES]
        order[~np.isfinite(np.take_along_axis(seen, order, 1))] = -1
        return np.pad(order, ((0, 0), (0, COPIES - order.shape[1])), constant_values=-1)

    def query_ratio(self, sample: np.ndarray, k: int, share: float) -> float:
        """The ratio within which ``share`` of the sample's own neighbours lie."""
        asked = sample[:400]
        distance = squared(asked, sample)
        distance[np.arange(len(asked)), np.arange(len(asked))] = np.inf
        near = np.argsort(distance, axis=1)[:, :min(k, len(sample) - 1)]
        if not near.size:
            return np.inf
        to = np.sqrt(squared(asked, self.at))
        homes = np.concatenate([self.homes(part) for part in in_blocks(sample)])[near]
        least = np.where(homes >= 0, to[np.arange(len(asked))[:, None, None], homes], np.inf).min(2)
        closest = to.min(1)
        inside = closest > 1e-6 * to.mean(1)  # a vector that is a centroid itself says nothing
        return float(np.quantile(least[inside] / closest[inside, None], share)) if inside.any() else 1.0


def closest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` nearest rows (not those with its own id), ties to smaller ids."""
    rough = squared(queries, vectors)
    slack = 1e-9 * ((queries * queries).sum(1) + (vectors * vectors).sum(1).max())
    for i, distance in enumerate(rough):
        distance[ids == own[i]] = np.inf
        limit = np.partition(distance, k - 1)[k - 1] if len(distance) > k else np.inf
        at = np.flatnonzero((distance <= limit + slack[i]) & np.isfinite(distance))
        exact = np.sqrt(((vectors[at] - queries[i]) ** 2).sum(1))
        order = np.lexsort((ids[at], exact))[:k]
        yield i, at[order], exact[order]


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, share: float = 0.985) -> DataFrame:
    """The ``k`` nearest vectors by Euclidean distance of every vector for which ``queries`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``, all of one length.  All rows are indexed and can be
    found, except null and zero vectors and those with null or non-finite components, which take no
    part.  Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; fewer than ``k`` rows only
    if there are fewer candidates.  Rows that repeat a ``vec_id`` count as one vector, and rows
    without one are left out.  ``share`` of true neighbours are expected in the lists searched.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    n = rows.count()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = matrix(sample.column(0).combine_chunks())
    centroids = Centroids(sample, min(MOST_LISTS, -(-n // LIST_ROWS)))
    ratio = centroids.query_ratio(sample, k, share)
    # A vector lies in up to COPIES lists, and a query is no neighbour of its own.
    least = ROOM * COPIES * (k + 1)

    def spread(asking: bool):
        shared = spark.sparkContext.broadcast(centroids)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for begin in range(0, batch.num_rows, 1024):
                    part = batch.slice(begin, 1024)
                    own = matrix(part.column(1))
                    if asking:
                        at, lists = np.nonzero(np.isfinite(shared.value.search_enough(own, ratio, least)))
                    else:
                        homes = shared.value.homes(own)
                        at, places = np.nonzero(homes >= 0)
                        lists = homes[at, places]
                    yield pa.RecordBatch.from_arrays([pa.array(lists.astype(np.int64)), part.column(0).take(pa.array(at)),
                                                      part.column(1).take(pa.array(at))], ["list", "vec_id", "embedding"])
        return run

    kind = "list long, vec_id long, " + f"embedding {rows.schema['embedding'].dataType.simpleString()}"
    lists = stored(rows.mapInArrow(spread(False), kind), "posting-lists")
    centroids.held = np.zeros(len(centroids.at), dtype=np.int64)
    for row in lists.groupBy("list").agg(F.count_distinct("vec_id").alias("n")).collect():  # at most MOST_LISTS rows
        centroids.held[row["list"]] = row["n"]
    asked = stored(rows.where(queries).mapInArrow(spread(True), kind), "routed-queries")

    # A group is a block of a list with a block of its queries, so none grows with the data.
    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))

    parts = blocks(lists, "blocks").join(blocks(asked, "turns"), "list")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        df = df.join(F.broadcast(parts), "list")  # at most MOST_LISTS rows
        return df.select("list", F.pmod(F.xxhash64("vec_id"), F.col(own)).alias(own),
                         F.explode(F.expr(f"sequence(0L, {other} - 1)")).alias(other), "vec_id", "embedding")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
        if not len(left) or not len(right):
            return none
        ids, own = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        data = np.stack(left["embedding"]).astype(np.float64)
        found = [none]
        for begin in range(0, len(right), 512):
            asking = np.stack(right["embedding"].iloc[begin:begin + 512]).astype(np.float64)
            for i, at, score in closest(asking, data, ids, own[begin:begin + 512], k):
                found.append(pd.DataFrame({"query_id": own[begin + i], "vec_id": ids[at], "score": score}))
        return pd.concat(found[1:]) if len(found) > 1 else none

    group = ["list", "blocks", "turns"]
    found = dealt(lists, "blocks", "turns").groupBy(group).cogroup(
        dealt(asked, "turns", "blocks").groupBy(group)).applyInPandas(search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
