"""Text jobs over the books in ``corpus_lines`` (and the glossary and code tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions.text import PLAIN_WORDS, SPACE_PIECES, SPACED_WORDS, TESTED_WORDS, Tokenizer, sentence_tokens
from ...operators import text as T
from ...operators.glossary_gaps import glossary_gaps as find_gaps
from ...session import new_work_dir
from ...sources.glossary import parse_glossary
from ...sources.tables import read_table, spread

KEYWORDS = ["if", "and", "but", "ta", "en"]


def _lines(spark, data_dir):
    """The book lines, spread for tokenizing when the scan yields few partitions."""
    return spread(read_table(spark, data_dir, "corpus_lines"), ["doc_id", "line_no"])


def word_count_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Count lower-cased words (default tokenizer) and write them ordered by count.

    The counts are written as a Parquet folder sorted by ``n`` descending, then word;
    the returned DataFrame reads that folder back in the same order.
    """
    out = output_dir or new_work_dir(spark, "word-counts")
    counts = T.word_counts(T.explode_words(_lines(spark, data_dir), "default"))
    order = [F.col("n").desc(), F.col("word").asc()]
    counts.orderBy(*order).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).orderBy(*order)


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word with its position in the line (default tokenizer)."""
    return T.explode_words(_lines(spark, data_dir), "default", keep=("doc_id", "line_no"),
                           with_pos=True)


def split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's token array under the sentence tokenizer, interior empty pieces kept."""
    return _lines(spark, data_dir).select("doc_id", "line_no", sentence_tokens("line").alias("tokens"))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words under the white-space tokenizer."""
    return T.top_words(T.word_counts(T.explode_words(_lines(spark, data_dir), "whitespace")), 10)


def hello_corpus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count, token count, vocabulary size and top ten words (sentence tokenizer)."""
    lines = _lines(spark, data_dir)
    counts = T.word_counts(T.explode_words(lines, "sentence"))
    none = F.lit(None).cast("string")
    n_lines = lines.agg(F.lit("lines").alias("measure"), none.alias("word"),
                        F.count(F.lit(1)).alias("n"))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tokens"),
                        F.count(F.lit(1)).alias("distinct_words"))
    n_tokens = totals.select(F.lit("tokens").alias("measure"), none.alias("word"), F.col("tokens").alias("n"))
    n_distinct = totals.select(F.lit("distinct_words").alias("measure"), none.alias("word"),
                               F.col("distinct_words").alias("n"))
    top = T.top_words(counts, 10).select(F.lit("top").alias("measure"), "word", "n")
    return n_lines.unionByName(n_tokens).unionByName(n_distinct).unionByName(top)


def pair_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword counts, the most frequent word and the longest word (pair tokenizer)."""
    counts = T.word_counts(T.explode_words(_lines(spark, data_dir), "pair"))
    kw = T.keyword_counts(counts, KEYWORDS).select(F.lit("keyword").alias("measure"), "word", "n")
    top = T.most_frequent_word(counts).select(F.lit("most_frequent").alias("measure"), "word", "n")
    longest = T.longest_word(counts).select(F.lit("longest").alias("measure"), "word", "n")
    return kw.unionByName(top).unionByName(longest)


def repartitioned_top_word(spark: SparkSession, data_dir: str,
                           partition_counts=(2, 4, 6, 8)) -> DataFrame:
    """The most frequent word after spreading the lines over 2, 4, 6 and 8 partitions.

    Lines are spread by a hash of their unique key, which needs no sort (a round-robin
    repartition sorts every row first to stay deterministic).
    """
    lines = read_table(spark, data_dir, "corpus_lines")
    parts = []
    for p in partition_counts:
        spread = lines.repartition(p, "doc_id", "line_no")
        counts = T.word_counts(T.explode_words(spread, "pair"))
        parts.append(T.most_frequent_word(counts).select(F.lit(p).alias("partitions"), "word", "n"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def anagram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anagram groups of distinct words of 7+ letters, the largest group and the longest."""
    groups = T.anagram_groups(T.distinct_long_words(_lines(spark, data_dir), 7))
    return T.anagram_report(groups)


def distinct_long_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct a-z words of at least seven letters."""
    return T.distinct_long_words(_lines(spark, data_dir), 7)


def consonant_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words whose longest consonant run is the longest of the corpus."""
    return T.longest_consonant_words(_lines(spark, data_dir))


def letter_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of A-Z over every line."""
    return T.letter_frequency(_lines(spark, data_dir))


def letter_code_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter counts joined to code durations, and the frequency/duration inversions."""
    freq = T.letter_frequency(_lines(spark, data_dir))
    joined = T.letter_code_join(freq, read_table(spark, data_dir, "letter_codes"))
    null_s, null_l, null_i = (F.lit(None).cast(t) for t in ("string", "bigint", "int"))
    letters = joined.select(F.lit("letter").alias("kind"), F.col("letter").alias("l_letter"),
                            F.col("n").alias("l_n"), F.col("duration").alias("l_duration"),
                            null_s.alias("r_letter"), null_l.alias("r_n"), null_i.alias("r_duration"))
    inv = T.code_inversions(joined).select(F.lit("inversion").alias("kind"), "l_letter", "l_n", "l_duration",
                                          "r_letter", "r_n", "r_duration")
    return letters.unionByName(inv)


def scan_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The letter code table with each code's duration."""
    return T.code_table(read_table(spark, data_dir, "letter_codes"))


def glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_glossary(read_table(spark, data_dir, "glossary_lines"))


def scan_glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed glossary: one target per source, the last entry winning."""
    return glossary(spark, data_dir)


def translate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every book line translated word by word with the glossary."""
    return T.translate_lines(_lines(spark, data_dir), glossary(spark, data_dir))


def translated_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of the translated books."""
    return T.translated_word_counts(_lines(spark, data_dir), glossary(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str, log2_bins: int = 14) -> DataFrame:
    """Approximate distinct words per book and overall (row with null doc_id).

    One rollup over the exploded words computes both levels with HyperLogLog sketches
    merged map-side, which count short books exactly; no exact distinct set is ever gathered.
    """
    w = T.explode_words(_lines(spark, data_dir), "default", keep=("doc_id",))
    return (w.rollup("doc_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", log2_bins)).alias("distinct_words"))
             .where(F.col("distinct_words") > 0))


def take_rows(spark: SparkSession, data_dir: str, offset: int = 0, n: int = 10) -> DataFrame:
    """Rows offset+1 .. offset+n of the books in (doc_id, line_no) order."""
    return T.take_rows(_lines(spark, data_dir).select("doc_id", "line_no", "line"),
                       ["doc_id", "line_no"], n, offset)


def tokenizer_report(spark: SparkSession, data_dir: str,
                     tokenizers: tuple[Tokenizer, ...] = (SPACE_PIECES, PLAIN_WORDS, TESTED_WORDS)) -> DataFrame:
    """Tokens, vocabulary and most frequent word of the books under each of ``tokenizers``."""
    return T.compare_tokenizers(_lines(spark, data_dir), list(tokenizers))


def book_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each book apart from the others."""
    return T.keywords(_lines(spark, data_dir), TESTED_WORDS, k)


def glossary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the books that the glossary lacks, with the glossary entries spelt almost alike."""
    return find_gaps(_lines(spark, data_dir), parse_glossary(read_table(spark, data_dir, "glossary_lines")), SPACED_WORDS)
