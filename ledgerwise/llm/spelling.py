"""Spelling variants: words one edit apart, found through k-d trees over letter counts.

Inserting or deleting a letter changes one count by one, replacing a letter changes two.  Words
one edit apart therefore lie within a distance of two (sum of absolute differences) in the space
of letter counts.  The words of each length are searched by those of the same and the next
smaller length; boxes of a tree that lie too far from a word are skipped, and the order of the
letters decides about what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.components import stored

#: Letters a to z have a count each; all others share these further ones.
OTHER_LETTERS = 6
LETTERS = 26 + OTHER_LETTERS
#: Words of one length that one task searches; longer lists are cut by the upper levels of a tree.
CELL_WORDS = 40_000
#: About so many words, drawn from all at every size, decide by their letter counts where long lists are cut.
SAMPLE_WORDS = 100_000
#: Words in a leaf of a tree.
LEAF_WORDS = 64
_PAIRS_AT_ONCE = 1 << 19


def words_of(text: Column, least: int = 6) -> Column:
    """Maximal runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) of at least ``least`` letters, with
    A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{least},}}"), F.lit(0))
    upper = "".join(map(chr, range(65, 91)))
    return F.transform(runs, lambda run: F.when(F.octet_length(run) == F.char_length(run), F.lower(run))
                       .otherwise(F.translate(run, upper, upper.lower())))


def _code_points(words: np.ndarray, length: int) -> np.ndarray:
    return np.ascontiguousarray(words.astype(f"<U{length}")).view(np.uint32).reshape(len(words), length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter stands in each word; ``codes`` has a row of code points for each, 0 at the end."""
    kind = np.where((codes >= 97) & (codes <= 122), codes - 97, 26 + codes % OTHER_LETTERS)
    at = (np.arange(len(codes))[:, None] * LETTERS + kind)[codes > 0]
    return np.bincount(at, minlength=len(codes) * LETTERS).reshape(-1, LETTERS).astype(np.int32)


def _halving(counts: np.ndarray) -> tuple[int, int]:
    """The letter and the count that divide some words most evenly: up to it, and above."""
    best = (len(counts), 0, 0)
    for most in range(int(np.median(counts.max(axis=1))) + 1):
        uneven = np.abs(2 * (counts <= most).sum(axis=0) - len(counts))
        letter = int(uneven.argmin())
        best = min(best, (int(uneven[letter]), letter, most))
    return best[1], best[2]


def _signatures(counts: np.ndarray) -> np.ndarray:
    """Two bits a letter (at least one, at least two): as many bits differ as counts do, or fewer."""
    bits = np.stack([counts >= 1, counts >= 2], axis=2).reshape(len(counts), -1)
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


def close_counts(points: np.ndarray, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, point) whose letter counts differ by about ``radius`` or less, none missed.

    All queries go down the tree of the points together; each box keeps those near enough.
    """
    point_bits, query_bits = _signatures(points), _signatures(queries)
    waiting = [(np.arange(len(points)), np.arange(len(queries)))]
    while waiting:
        inside, near = waiting.pop()
        if not len(inside) or not len(near):
            continue
        box = points[inside]
        low, high = box.min(axis=0), box.max(axis=0)
        varied = np.flatnonzero(low < high)
        rest = queries[near]
        outside = np.maximum(np.maximum(low - rest, rest - high), 0).sum(axis=1)
        near = near[outside <= radius]
        if len(inside) > LEAF_WORDS and len(varied):
            letter, most = _halving(box)
            left = box[:, letter] <= most
            if left.any() and not left.all():
                waiting += [(inside[left], near), (inside[~left], near)]
                continue
        for start in range(0, len(near), max(1, _PAIRS_AT_ONCE // len(inside))):
            some = near[start:start + max(1, _PAIRS_AT_ONCE // len(inside))]
            differ = np.bitwise_count(query_bits[some][:, None] ^ point_bits[inside][None, :])
            query, point = np.nonzero(differ <= radius)
            yield some[query], inside[point]


def one_edit_apart(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether words, as rows of code points, are one edit apart: of equal length with one letter
    replaced, or of the next length with one inserted."""
    length = shorter.shape[1]
    if length == longer.shape[1]:
        return (shorter != longer).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(shorter == longer[:, :length], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= length


def _search(group: pd.DataFrame) -> pd.DataFrame:
    """For each word of one cell and each word that searched it: how many near words it met, and the
    most frequent of them."""
    length = int(group["length"].iloc[0])
    group = group.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    words, stored_here = group["word"].to_numpy(), group["stored"].to_numpy()
    sizes = group["word"].str.len().to_numpy()
    codes = {size: _code_points(words[sizes == size], size) for size in (length - 1, length) if (sizes == size).any()}
    row = np.zeros(len(group), dtype=np.int64)
    for size in codes:
        row[sizes == size] = np.arange((sizes == size).sum())
    points = np.flatnonzero(stored_here)
    point_counts = letter_counts(codes[length][row[points]]) if len(points) else None
    met, best = np.zeros(len(group), dtype=np.int64), np.full(len(group), len(group))
    for size in codes if len(points) else ():
        queries = np.flatnonzero(sizes == size)
        found = close_counts(point_counts, letter_counts(codes[size][row[queries]]), 2 if size == length else 1)
        for query, point in found:
            query, point = queries[query], points[point]
            near = one_edit_apart(codes[size][row[query]], codes[length][row[point]])
            query, point = query[near], point[near]
            met += np.bincount(query, minlength=len(group))
            np.minimum.at(best, query, point)
            if size < length:
                met += np.bincount(point, minlength=len(group))
                np.minimum.at(best, point, query)
    some = np.flatnonzero(met)
    return pd.DataFrame({"word": words[some], "n_near": met[some], "near_n": group["n"].to_numpy()[best[some]],
                         "near": words[best[some]]})


def _cut(counts: np.ndarray, parts: int) -> tuple | None:
    """Upper levels of a tree over some letter counts with about ``parts`` cells: nested
    (letter, count, cells up to it, cells above), or None for a cell."""
    if parts < 2 or len(counts) < 2 or (counts == counts[0]).all():
        return None
    letter, most = _halving(counts)
    left = counts[:, letter] <= most
    if left.all() or not left.any():
        return None
    return letter, most, _cut(counts[left], parts // 2), _cut(counts[~left], parts - parts // 2)


def _cells(tree: tuple | None, counts: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, int]]:
    """(rows, cell) for every cell of ``tree`` within ``radius`` of the rows' letter counts."""
    waiting = [(tree, 1, np.arange(len(counts)), np.full(LETTERS, -1), np.full(LETTERS, np.iinfo(np.int32).max))]
    while waiting:
        node, cell, rows, low, high = waiting.pop()
        outside = np.maximum(np.maximum(low + 1 - counts[rows], counts[rows] - high), 0).sum(axis=1)
        rows = rows[outside <= radius]
        if node is None:
            yield rows, cell
        elif len(rows):
            letter, most, left, right = node
            upper, lower = high.copy(), low.copy()
            upper[letter], lower[letter] = min(high[letter], most), max(low[letter], most)
            waiting += [(left, 2 * cell, rows, low, upper), (right, 2 * cell + 1, rows, lower, high)]


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n`` for every word with another one edit away: how many there are
    and the most frequent of them (ties: the smaller in code-point order).

    ``counts`` has distinct words (``word``) with their frequency ``n``.  Words of a length that has more than
    ``CELL_WORDS`` are dealt over cells by letter counts, and a word searches all cells in reach.
    Words made of the very same letters stay in one cell.
    """
    many = counts.groupBy(F.char_length("word").alias("length")).agg(F.count(F.lit(1)).alias("words")).where(
        F.col("words") > CELL_WORDS).collect()
    trees = {}
    if many:
        one_in = -(-sum(r.words for r in many) // SAMPLE_WORDS)
        drawn = counts.where(F.char_length("word").isin([r.length for r in many]) & (F.pmod(F.xxhash64("word"), F.lit(one_in)) == 0))
        sample = np.array([r.word for r in drawn.select("word").collect()], dtype=object)
        sizes = np.array([len(word) for word in sample])
        for r in many:
            known = letter_counts(_code_points(sample[sizes == r.length], r.length))
            trees[r.length] = _cut(known, -(-r.words // CELL_WORDS) * 2)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = batch["word"].to_numpy(zero_copy_only=False), batch["n"].to_numpy()
            sizes = np.array([len(word) for word in words])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                found = letter_counts(_code_points(words[rows], int(size)))
                homes = np.zeros(len(rows), dtype=np.int64)
                for here, cell in _cells(trees.get(int(size)), found, 0):
                    homes[here] = cell
                for length, radius in ((int(size), 2), (int(size) + 1, 1)):
                    for here, cell in _cells(trees.get(length), found, radius):
                        stored_here = (homes[here] == cell) & (length == size)
                        yield pa.RecordBatch.from_pydict({
                            "length": np.full(len(here), length, dtype=np.int32), "cell": np.full(len(here), cell, dtype=np.int64),
                            "word": pa.array(words[rows[here]], pa.string()), "n": n[rows[here]], "stored": stored_here})

    dealt = counts.select("word", "n").mapInArrow(deal, "length int, cell long, word string, n long, stored boolean")
    met = dealt.groupBy("length", "cell").applyInPandas(_search, "word string, n_near long, near_n long, near string")
    best = F.min_by(F.struct("near", "near_n"), F.struct((-F.col("near_n")).alias("rarity"), "near"))
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.*")


def spelling_forms(counts: DataFrame, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``counts``.

    A word's ``form`` is its most frequent near word, if that is at least ``times`` as frequent; else
    null.  ``root`` is where the chain of forms ends, the word itself if it has none.  Each form is
    more frequent than the last, so chains end; every round doubles the steps taken along them.
    An empty table gives an empty one.
    """
    counts = stored(counts.select("word", "n"), "spelling-counts")
    known = F.coalesce(F.col("near_n") >= times * F.col("n"), F.lit(False))
    found = stored(counts.join(near_words(counts), "word", "left").select(
        "word", F.when(known, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(known, F.col("near_n")).alias("form_n")), "spelling-forms")
    chains = found.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chains = stored(chains.drop("moved").join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-chains")
        if not chains.where("moved").take(1):
            break
    return found.join(chains.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def frequent_words(words: DataFrame, least: int = 5) -> DataFrame:
    """``word, n`` of the words (one row for each occurrence) that occur at least ``least`` times."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
