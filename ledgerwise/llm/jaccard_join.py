"""Exact Jaccard self-join of documents on word n-grams, through a token-group matrix.

A token is the content of one *cell*: the shingle hash range is cut into cells, and documents with
few different shingles must agree on a whole cell (differences cannot reach every cell).  In short
documents each shingle is a token.  Similar documents form groups of bounded size: each joins the
most widely shared document, its *hub*, among those it has tokens in common with.

Groups are first searched inside, their hub included, and what is linked becomes one component.
Documents that still share a token with another component are then looked at by single shingles,
the rarest ones only: a changed copy has more shingles of its own than a link allows, where whole
cells still agree with many others.  A document is a query against every group that shares such a
shingle with another component, and no other.  In a group pair that is opened, the union of shingles
bounds a query's overlap once more, and only queries above the bound are compared with members.
No pair at or above the threshold is lost, except between documents connected already.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.components import components, local_roots, stored
from ledgerwise.llm.words import mix, word_hashes
from ledgerwise.operators.joins import lookup
from ledgerwise.session import new_work_dir, passing_work_dirs

#: Sizes of sets that share a layout of cells differ by this factor at most.
CLASS_RATIO = 1.35
#: Cells for each one that differences can reach, and some more for short documents.
CELL_SHARE, SPARE_CELLS = 1.3, 3
#: Sets up to this size are compared by single shingles, since many of their cells would be empty.
SHORT = 16
#: Shingles held by a group at most, apart from a single longer document.
GROUP_SHINGLES = 50_000


def shingle_sets(texts, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams; a shorter text is one n-gram."""
    for hashes in word_hashes(texts):
        if not len(hashes):
            yield hashes
            continue
        n = min(words, len(hashes))
        grams = np.full(len(hashes) - n + 1, n, dtype=np.uint64)
        for i in range(n):
            grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(hashes) - n + 1 + i]
        yield np.unique(mix(grams))


@lru_cache(maxsize=512)
def _layout(number: int, percent: int) -> tuple[int, int, np.ndarray]:
    """Largest set of a size class, how many cells linked sets agree on, and where cells begin."""
    top = int(np.ceil(10 * CLASS_RATIO ** number))
    reached = 2 * top * (100 - percent) // (100 + percent)
    cells = int(reached * CELL_SHARE) + SPARE_CELLS
    return top, cells - reached, np.array([(i << 64) // cells for i in range(1, cells)], dtype=np.uint64)


def _class_of(size: int, percent: int) -> int:
    number = max(0, int(np.log(max(size, 10) / 10) / np.log(CLASS_RATIO)) - 1)
    while _layout(number, percent)[0] < size:
        number += 1
    return number


def cell_tokens(shingles: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """One hash for the content of each cell, under every layout that a partner may use, each with the
    number of them that the set shares with any partner at least; shingles where a partner may be short.

    A layout has cells enough for its largest sets.  Differences with the partners of a smaller set
    reach fewer of them, so the last cells of its layout are left out by as many."""
    n = len(shingles)
    most = n * 100 // percent
    if most == n and (n - 1) * 100 < percent * n:
        return []  # only an equal set can reach the threshold
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(mix(shingles), out=sums[1:])
    out = [(-(-n * percent // 100), mix(shingles))] if n * percent <= SHORT * 100 else []
    if n <= SHORT:
        return out
    for number in range(_class_of(n, percent), _class_of(most, percent) + 1):
        top, agreed, begins = _layout(number, percent)
        reached = (n + min(top, most)) * (100 - percent) // (100 + percent)
        at = np.concatenate(([0], np.searchsorted(shingles, begins), [n]))
        content = sums[at[1:]] - sums[at[:-1]]
        place = np.arange(len(content), dtype=np.uint64) + np.uint64(number << 40)
        full = at[1:] > at[:-1]
        shared = agreed - int((~full).sum())  # cells that are empty in both sets agree too
        if shared > 0:
            content, place = content[full], place[full]
        sent = len(content) - (len(begins) + 1 - agreed - reached)
        content, place = content[:sent], place[:sent]
        out.append((max(shared, 1), mix(content + mix(place + np.uint64(1)))))
    return out


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64).view(np.int64)


def _offsets(lists: list) -> pa.Array:
    return pa.array(np.concatenate(([0], np.cumsum([len(x) for x in lists]))).astype(np.int32))


def _key(shingles: np.ndarray) -> int:
    """One hash for a whole set; 0 for an empty one."""
    return mix(np.add.reduce(mix(shingles + np.uint64(7)), keepdims=True))[0] if len(shingles) else 0


def _summaries(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = [], []
            for s in shingle_sets(batch.column(1).to_pylist(), words):
                sizes.append(len(s))
                keys.append(_key(s))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(_signed(np.array(keys, np.uint64)))],
                ["doc_id", "n_shingles", "key"])
    return run


def _cells(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0}
        for batch in batches:
            keys, lots = [], []
            for s in shingle_sets(batch.column(0).to_pylist(), words):
                key = _key(s)
                if key not in seen:  # once for all copies here
                    seen.add(key)
                    own = cell_tokens(s, percent)
                    keys += [key] * len(own)
                    lots += own
            tokens = _signed(np.concatenate([x for _, x in lots])) if lots else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(_signed(np.array(keys, np.uint64))), pa.array([n for n, _ in lots], pa.int32()),
                pa.ListArray.from_arrays(_offsets([x for _, x in lots]), pa.array(tokens))], ["key", "shared", "tokens"])
    return run


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``token`` and ``key``, those whose token another key has as well, each once."""
    last, open_ = None, False  # the row before, and whether it is still to be sent if repeated
    for batch in batches:
        token, key = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        new = np.ones(len(token), dtype=bool)
        new[1:] = (token[1:] != token[:-1]) | (key[1:] != key[:-1])
        if last is not None and len(new):
            new[0] = (last.column(0)[0].as_py(), last.column(1)[0].as_py()) != (token[0], key[0])
        if not new.any():
            continue
        batch, token = batch.filter(pa.array(new)), token[new]
        same = token[1:] == token[:-1]
        keep = np.zeros(len(token), dtype=bool)
        keep[1:] |= same
        keep[:-1] |= same
        if last is not None and last.column(0)[0].as_py() == token[0]:
            keep[0] = True
            if open_:
                yield last
        last, open_ = batch.slice(batch.num_rows - 1), not keep[-1]
        yield batch.filter(pa.array(keep))


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = list(shingle_sets(batch.column(0).to_pylist(), words))
            yield pa.RecordBatch.from_arrays([
                pa.array(_signed(np.array([_key(s) for s in held], np.uint64))), pa.array([s.tobytes() for s in held], pa.binary())],
                ["key", "shingles"])
    return run


def _single_shingles(percent: int):
    """The shingles of each set, with the number of them that it shares with any partner at least."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(x, dtype=np.int64) for x in batch.column("shingles").to_pylist()]
            tokens = pa.array(np.concatenate(held)) if held else pa.array([], pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column("key"), pa.array([-(-len(x) * percent // 100) for x in held], pa.int32()),
                pa.ListArray.from_arrays(_offsets(held), tokens)], ["key", "shared", "tokens"])
    return run


def linked_in_group(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of sets at or above the threshold; opens ``right`` only for sets of ``left``
    whose overlap with its union can still reach it."""
    tokens = np.concatenate(right)
    owner = np.repeat(np.arange(len(right)), [len(x) for x in right])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    union, first = np.unique(tokens, return_index=True)
    first = np.append(first, len(tokens))
    sizes = np.array([len(x) for x in right])
    a, b = [], []
    for i, query in enumerate(left):
        at = np.searchsorted(union, query)
        at = at[(at < len(union)) & (union[np.minimum(at, len(union) - 1)] == query)]
        if len(at) * 100 < percent * len(query):
            continue
        count = first[at + 1] - first[at]
        ends = np.cumsum(count)
        rows = np.repeat(first[at] - ends + count, count) + np.arange(ends[-1])
        both = np.bincount(owner[rows], minlength=len(right))
        hit = np.flatnonzero(100 * both >= percent * (len(query) + sizes - both))
        a.append(np.full(len(hit), i))
        b.append(hit)
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate(a or [none]), np.concatenate(b or [none])


def _search(percent: int):
    """Links between the sets of two groups, or of one group when both are the same."""
    def run(pair: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["key", "own"])
        sets = [np.frombuffer(x, dtype=np.uint64) for x in rows["shingles"]]
        one, two = (np.flatnonzero((rows["own"] == own).to_numpy()) for own in pair)
        if not len(one) or not len(two):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        a, b = linked_in_group([sets[i] for i in one], [sets[i] for i in two], percent)
        root = local_roots(len(sets), one[a], two[b])
        moved = np.flatnonzero(root != np.arange(len(sets)))
        key = rows["key"].to_numpy()
        return pd.DataFrame({"a": key[moved], "b": key[root[moved]]})
    return run


def _rarest(tokens: DataFrame, name: str) -> DataFrame:
    """``token, key, weight``: the rarest tokens of each set, as many as any partner must have one of.

    ``tokens`` has ``key, shared, tokens``; ``shared`` is how many of them a partner has at least.
    ``weight`` adds up how many sets hold each of the set's tokens."""
    tokens = tokens.select(F.explode("tokens").alias("token"), "key", "shared")
    tokens = tokens.repartition("token").sortWithinPartitions("token", "key").mapInArrow(
        _repeated, "token long, key long, shared int")
    tokens = stored(tokens, f"repeated-{name}")
    tokens = lookup(tokens, tokens.groupBy("token").agg(F.count("*").alias("n")), ["token"])
    own = Window.partitionBy("key")
    frequent = F.row_number().over(Window.partitionBy("key", "shared").orderBy(F.desc("n"), "token"))
    tokens = tokens.repartition("key").select("token", "key", "shared", F.sum("n").over(own).alias("weight"), frequent.alias("place"))
    return stored(tokens.where("place >= shared").select("token", "key", "weight"), f"shared-{name}")


def _shared_tokens(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``token, key, weight``: the rarest cells of each document."""
    return _rarest(docs.select("text").mapInArrow(
        _cells(words, percent), "key long, shared int, tokens array<long>"), "tokens")


def _hub_groups(tokens: DataFrame, sizes: DataFrame) -> DataFrame:
    """``key, own, hub``: the group of each set, a part of those that gather around its hub."""
    top = tokens.groupBy("token").agg(F.max(F.struct("weight", "key")).alias("top"))
    hubs = lookup(tokens, top, ["token"]).groupBy("key").agg(F.max("top")["key"].alias("hub")).join(sizes, "key")
    parts = hubs.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("parts"))
    own = F.xxhash64("hub", F.pmod(F.xxhash64("key"), "parts"))
    return stored(lookup(hubs, parts, ["hub"]).select("key", own.alias("own"), "hub"), "hub-groups")


def _between_components(tokens: DataFrame, name: str) -> DataFrame:
    """The rows of tokens that several components hold, with ``main``, the one that holds most.

    ``tokens`` has ``token, key, own, component``."""
    main = tokens.groupBy("token", "component").agg(F.count("*").alias("n")).groupBy("token").agg(
        F.count("*").alias("components"), F.max(F.struct("n", "component"))["component"].alias("main"))
    return stored(lookup(tokens, main.where("components > 1"), ["token"]), name)


def _merged_tokens(tokens: DataFrame) -> DataFrame:
    """``tokens`` with one token in place of all those that are held in the same groups and components:
    the shingles that a text's changed copies have in common lead each copy to the same groups."""
    held = tokens.groupBy("token", "own").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    alike = held.groupBy("token").agg(F.bit_xor(F.xxhash64("own", "low", "high")).alias("alike"))
    return lookup(tokens, alike, ["token"]).select(F.col("alike").alias("token"), "key", "own", "component").distinct()


def _openings(tokens: DataFrame) -> DataFrame:
    """``key, own, a, b``: the pairs of groups in which a set meets others of its tokens' holders.

    ``tokens`` has ``token, key, own, component, main``.  Most holders of a common token are in one
    component; they meet only the groups of the others, so their number is not multiplied by itself."""
    groups = tokens.groupBy("token", F.col("own").alias("with")).agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.first("main").alias("most"))
    apart = "own <> with AND (component <> low OR component <> high)"
    met = (tokens.where("component <> main").join(groups.drop("most"), "token").where(apart)).unionByName(
        tokens.where("component = main").join(groups.where("low <> most OR high <> most").drop("most"), "token").where(apart))
    return met.select("key", "own", F.least("own", "with").alias("a"), F.greatest("own", "with").alias("b")).distinct()


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that a chain of Jaccard links connects.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.  Two documents link
    when their sets of distinct ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100.  Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest ``doc_id`` reachable).  A null, empty or white-space text has no
    shingles and stands alone; a row without ``doc_id`` can link others and gets their
    ``component_id``, or null if it has none.  Equal texts are compared once.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    every = stored(docs.mapInArrow(
        _summaries(words), "doc_id long, n_shingles long, key long"), "shingle-summaries")

    result = new_work_dir(spark, "shingle-groups")
    with passing_work_dirs(spark):
        distinct = every.where("n_shingles > 0").groupBy("key").agg(
            F.min("n_shingles").alias("n_shingles"), F.min("doc_id").alias("doc_id"))
        tokens = _shared_tokens(docs, words, percent)
        groups = _hub_groups(tokens, distinct.select("key", "n_shingles"))

        wanted = groups.select("key").join(distinct, "key").select("doc_id").distinct()
        texts = docs.join(wanted, F.equal_null(docs["doc_id"], wanted["doc_id"]), "left_semi").select("text")
        sets = stored(texts.mapInArrow(_sets(words), "key long, shingles binary"), "shingle-sets")

        def search(opened: DataFrame) -> DataFrame:
            return sets.join(opened, "key").groupBy("a", "b").applyInPandas(_search(percent), "a long, b long")

        hubs = groups.select(F.col("hub").alias("key"), "own")  # a hub is in every part of its group
        inside = groups.select("key", "own").unionByName(hubs).distinct()
        links = stored(search(inside.select("key", "own", F.col("own").alias("a"), F.col("own").alias("b"))), "group-links")
        found = components(links, "group-components").withColumnRenamed("node", "key")
        members = groups.select("key", "own").join(found, "key", "left").withColumn("component", F.coalesce("component", "key"))
        apart = _between_components(tokens.select("token", "key").join(members, "key"), "open-tokens").select("key").distinct()
        shingles = _rarest(sets.join(apart, "key", "left_semi").mapInArrow(
            _single_shingles(percent), "key long, shared int, tokens array<long>"), "shingles")
        shingles = _between_components(_merged_tokens(shingles.select("token", "key").join(members, "key")), "open-shingles")
        between = search(stored(_openings(shingles), "opened-groups"))
        components(links.unionByName(between), "shingle-components").write.parquet(result)
    found = spark.read.schema("node long, component long").parquet(result)

    rows = every.select("doc_id", "n_shingles", "key").join(
        found.withColumnRenamed("node", "key"), "key", "left")
    rows = rows.select("doc_id", "n_shingles", F.coalesce("component", "key").alias("component"))
    least = rows.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (rows.join(least, "component", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def linked_documents(spark, data_dir: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.9 or more on 3-word shingles."""
    return jaccard_components(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=90)
