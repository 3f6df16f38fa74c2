"""Words that the glossary lacks, each with the entries spelt almost alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import Tokenizer
from .text import explode_pieces


def _shapes(words: DataFrame, role: str) -> DataFrame:
    """``shape, role``: what a word has in common with those one character away.

    Two words that differ by one replaced character are equal once it is deleted at the same place;
    a word with one inserted character equals the other once that is deleted.  ``'-'`` stands for
    a deletion to compare with whole words, ``'='`` for a whole word.
    """
    word = F.col("word")
    places = F.sequence(F.lit(1), F.char_length("word"))
    short = F.transform(places, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.char_length("word"))))
    replaced = F.transform(F.arrays_zip(places.alias("i"), short.alias("rest")), lambda x: F.concat(x["i"].cast("string"), F.lit(":"), x["rest"]))
    whole, deleted = ("=", "-") if role == "gap" else ("-", "=")
    shapes = F.concat(replaced, F.transform(F.array_distinct(short), lambda rest: F.concat(F.lit(deleted), rest)),
                      F.array(F.concat(F.lit(whole), word)))
    return words.select(word.alias(role), F.explode(shapes).alias("shape"))


def glossary_gaps(lines: DataFrame, sources: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``word, n, books, similar`` for every word of the books that equals no ``source``.

    ``similar`` lists the sources one character away (inserted, deleted or replaced), in code-point
    order.  Words are lower-cased, as are the sources; nothing else about them changes.  Only
    words short enough to be near a source are compared.
    """
    known = sources.select(F.lower("source").alias("word")).distinct()
    words = explode_pieces(lines, [tokenizer], ("doc_id",)).groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    gaps = (words.groupBy("word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("books"))
            .join(known, "word", "left_anti"))
    longest = known.agg((F.max(F.char_length("word")) + 1).alias("longest"))
    near = gaps.select("word").crossJoin(F.broadcast(longest)).where(F.char_length("word") <= F.col("longest"))
    similar = (_shapes(near, "gap").join(_shapes(known, "entry"), "shape").groupBy(F.col("gap").alias("word"))
               .agg(F.array_sort(F.collect_set("entry")).alias("similar")))
    return gaps.join(similar, "word", "left").select(
        "word", "n", "books", F.coalesce("similar", F.array().cast("array<string>")).alias("similar"))
