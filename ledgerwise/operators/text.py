"""Text operators: word counts, top words, anagrams, consonant runs, letter frequencies,
letter-code joins and word-by-word translation.

Scale notes
-----------
* Word frequency is steeply skewed; every count is a ``groupBy`` whose partial
  aggregation combines a hot word inside each task before the shuffle.
* Top-k results use ``orderBy().limit()``, which keeps k rows per task.
* Translation explodes words, joins them to the glossary (broadcast after a size check,
  shuffled otherwise) and regroups per line; a line is bounded by its length.
"""

from __future__ import annotations

from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import code_duration
from ..functions.text import (WHITESPACE_RUN, Tokenizer, is_blank, letter_words, longest_consonant_run,
                              sorted_letters, strip_ws, words)
from .joins import broadcast_if_small, lookup


def explode_words(lines: DataFrame, profile: str = "default", line_col: str = "line",
                  keep: tuple = (), with_pos: bool = False) -> DataFrame:
    """One row per word of each line under a tokenizer ``profile``."""
    arr = words(line_col, profile)
    if with_pos:
        return lines.select(*keep, F.posexplode(arr).alias("pos", "word"))
    return lines.select(*keep, F.explode(arr).alias("word"))


def word_counts(word_rows: DataFrame, word_col: str = "word") -> DataFrame:
    """``word, n``: occurrences of each word."""
    return word_rows.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """``rank, word, n``: the k most frequent words, ties to the smaller word."""
    order = [F.col("n").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "n")


def most_frequent_word(counts: DataFrame) -> DataFrame:
    """``word, n`` of the most frequent word (ties: smaller word)."""
    return counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(1)


def longest_word(counts: DataFrame) -> DataFrame:
    """``word, n`` of the word with the most characters (ties: smaller word)."""
    return counts.orderBy(F.char_length("word").desc(), F.col("word").asc()).limit(1).select("word", "n")


def keyword_counts(counts: DataFrame, keywords: list[str]) -> DataFrame:
    """``word, n`` for each keyword, 0 when it never occurs."""
    spark = counts.sparkSession
    wanted = spark.createDataFrame([(k,) for k in keywords], "word string")
    return (wanted.join(counts.where(F.col("word").isin(keywords)), "word", "left")
                  .select("word", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def distinct_long_words(lines: DataFrame, min_len: int = 7, line_col: str = "line") -> DataFrame:
    """``word, length``: distinct a-z words of at least ``min_len`` letters."""
    w = lines.select(F.explode(letter_words(line_col)).alias("word"))
    return (w.where(F.char_length("word") >= min_len).distinct()
             .select("word", F.char_length("word").cast("int").alias("length")))


def anagram_groups(long_words: DataFrame) -> DataFrame:
    """``signature, words, size`` for every signature shared by two or more distinct words.

    A group holds only words made of the same letters, so its size is bounded by the
    permutations of one word, never by the corpus.
    """
    return (long_words.select("word", sorted_letters("word").alias("signature"))
            .groupBy("signature")
            .agg(F.sort_array(F.collect_list("word")).alias("words"),
                 F.count(F.lit(1)).cast("int").alias("size"))
            .where(F.col("size") >= 2))


def anagram_report(groups: DataFrame) -> DataFrame:
    """Groups plus the largest group and the group of longest words, tagged by ``kind``."""
    largest = groups.orderBy(F.col("size").desc(), F.col("signature").asc()).limit(1)
    longest = groups.orderBy(F.char_length("signature").desc(), F.col("size").desc(),
                             F.col("signature").asc()).limit(1)
    cols = ["signature", "words", "size"]
    return (groups.select(F.lit("group").alias("kind"), *cols)
            .unionByName(largest.select(F.lit("largest").alias("kind"), *cols))
            .unionByName(longest.select(F.lit("longest").alias("kind"), *cols)))


def longest_consonant_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, run, length`` of every distinct word whose consonant run is the corpus maximum.

    The maximum is a one-row aggregate joined back by equality on the length.
    """
    w = lines.select(F.explode(letter_words(line_col)).alias("word")).distinct()
    runs = (w.select("word", longest_consonant_run("word").alias("run"))
             .withColumn("length", F.char_length("run").cast("int"))
             .where(F.col("length") > 0))
    best = runs.agg(F.max("length").alias("length"))
    return runs.join(F.broadcast(best), "length").select("word", "run", "length")


def letter_frequency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``letter, n``: counts of A-Z after full Unicode upper-casing, for letters that occur.

    Each line adds to 26 sums, so no row is made for a character and one row leaves a task.
    """
    upper = lines.select(F.upper(line_col).alias("upper"))
    sums = upper.agg(*[F.sum(F.regexp_count("upper", F.lit(c))).cast("bigint").alias(c) for c in ascii_uppercase])
    return sums.unpivot([], list(ascii_uppercase), "letter", "n").where("n > 0")


def code_table(codes: DataFrame) -> DataFrame:
    """``letter, code, duration`` of a letter-code table."""
    return codes.select("letter", "code", code_duration("code").alias("duration"))


def letter_code_join(freq: DataFrame, codes: DataFrame) -> DataFrame:
    """``letter, n, duration`` for letters present in both inputs (inner join on letter).

    The code table is broadcast once its size is counted."""
    return freq.join(broadcast_if_small(code_table(codes).select("letter", "duration")), "letter")


def code_inversions(joined: DataFrame) -> DataFrame:
    """Pairs (l, r) where r is strictly more frequent *and* has a strictly longer code.

    The inputs are letters, so both sides hold at most one row per letter of the
    alphabet; the theta join runs over a bounded broadcast.
    """
    l = joined.select(*[F.col(c).alias(f"l_{c}") for c in ("letter", "n", "duration")])
    r = joined.select(*[F.col(c).alias(f"r_{c}") for c in ("letter", "n", "duration")])
    return l.join(F.broadcast(r), (F.col("r_n") > F.col("l_n")) & (F.col("r_duration") > F.col("l_duration")))


def split_ws(line: Column) -> Column:
    """Pieces between runs of white space, ignoring leading and trailing white space."""
    return F.split(strip_ws(line), WHITESPACE_RUN)


def translated_pieces(lines: DataFrame, glossary: DataFrame, keys=("doc_id", "line_no"),
                      line_col: str = "line") -> DataFrame:
    """One row per white-space piece: ``keys, pos, piece, word, known``.

    ``word`` is the glossary target when the piece is a (case-sensitive) source.
    """
    pieces = lines.select(*keys, F.posexplode(split_ws(F.col(line_col))).alias("pos", "piece"))
    gl = broadcast_if_small(glossary.select(F.col("source").alias("piece"), "target"))
    joined = pieces.join(gl, "piece", "left")
    return joined.select(*keys, "pos", "piece",
                         F.coalesce("target", "piece").alias("word"),
                         F.col("target").isNotNull().alias("known"))


def translate_lines(lines: DataFrame, glossary: DataFrame, keys=("doc_id", "line_no"),
                    line_col: str = "line") -> DataFrame:
    """``keys, translated, n_known``: each line translated word by word, order kept."""
    pieces = translated_pieces(lines, glossary, keys, line_col)
    grouped = pieces.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("parts"),
        F.sum(F.col("known").cast("int")).cast("int").alias("n_known"))
    return grouped.select(*keys, F.array_join(F.transform("parts", lambda p: p["word"]), " ").alias("translated"),
                          "n_known")


def translated_word_counts(lines: DataFrame, glossary: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, n, translated``: counts of the translation's words as written."""
    pieces = translated_pieces(lines, glossary, keys=(), line_col=line_col).where(F.col("piece") != "")
    return pieces.groupBy("word").agg(F.count(F.lit(1)).alias("n"),
                                      F.max("known").alias("translated"))


def take_rows(df: DataFrame, order: list[str], n: int, offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+n`` of ``df`` in ``order``."""
    return df.orderBy(*order).offset(offset).limit(n)


def explode_pieces(lines: DataFrame, tokenizers: list[Tokenizer], keep: tuple[str, ...] = (),
                   line_col: str = "line") -> DataFrame:
    """``keep..., tokenizer, word``: the pieces that each tokenizer keeps of every line, from one
    pass over the lines."""
    each = F.explode(F.array(*[
        F.struct(F.lit(t.name).alias("tokenizer"), F.lit(t.keep_blank).alias("blanks"), t.pieces(line_col).alias("pieces"))
        for t in tokenizers])).alias("t")
    return (lines.select(*keep, each).select(*keep, "t.tokenizer", "t.blanks", F.explode("t.pieces").alias("word"))
            .where(F.col("blanks") | ~is_blank("word")).drop("blanks"))


def compare_tokenizers(lines: DataFrame, tokenizers: list[Tokenizer], line_col: str = "line") -> DataFrame:
    """``tokenizer, tokens, blank_tokens, distinct_words, top_word, top_n`` for each tokenizer;
    zeros and no top word if it keeps nothing.

    Words are counted first, so the last step adds up one row for each distinct word of a task.
    """
    counts = explode_pieces(lines, tokenizers, line_col=line_col).groupBy("tokenizer", "word").agg(
        F.count(F.lit(1)).alias("n"))
    top = F.min_by(F.struct("word", "n"), F.struct((-F.col("n")).alias("most"), "word"))
    totals = counts.groupBy("tokenizer").agg(
        F.sum("n").alias("tokens"), F.sum(F.when(is_blank("word"), F.col("n")).otherwise(0)).alias("blank_tokens"),
        F.count(F.lit(1)).alias("distinct_words"), top.alias("top"))
    names = lines.sparkSession.createDataFrame([(t.name,) for t in tokenizers], "tokenizer string")
    zero = F.lit(0).cast("bigint")
    return names.join(totals, "tokenizer", "left").select(
        "tokenizer", *[F.coalesce(c, zero).alias(c) for c in ("tokens", "blank_tokens", "distinct_words")],
        F.col("top.word").alias("top_word"), F.coalesce("top.n", zero).alias("top_n"))


def keywords(lines: DataFrame, tokenizer: Tokenizer, k: int = 10, group: str = "doc_id",
             line_col: str = "line") -> DataFrame:
    """``group, rank, word, n, books, score``: the ``k`` words that set each group of lines apart.

    ``score`` is n * ln(groups / books), rounded to six decimals, for a word that stands n times
    in the group and in ``books`` groups; ties go to the smaller word.  Words with a score of
    zero, such as those of every group, are never listed, so a group may have fewer than ``k``.
    Each task keeps the ``k`` best words of a group before they are shuffled by group.
    """
    counts = explode_pieces(lines, [tokenizer], (group,), line_col).groupBy(group, "word").agg(
        F.count(F.lit(1)).alias("n"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("books"))
    groups = lines.agg(F.countDistinct(group).alias("groups"))
    score = F.round(F.col("n") * F.ln(F.col("groups") / F.col("books")), 6)
    scored = lookup(counts, spread, ["word"]).crossJoin(F.broadcast(groups)).withColumn("score", score)
    best = Window.partitionBy(group).orderBy(F.col("score").desc(), "word")
    return (scored.where("score > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(group, "rank", "word", "n", "books", "score"))
