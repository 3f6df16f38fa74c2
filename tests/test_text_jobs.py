import pytest
from ledgerwise.plans import text as jobs
from oracle import run_sql

TEXT_JOBS = [
    "word_count_job", "tokenize_words", "split_lines", "top_words", "hello_corpus_job",
    "pair_word_count_job", "repartitioned_top_word", "distinct_long_words", "anagram_job",
    "consonant_run_job", "letter_frequency", "letter_code_job", "scan_code_table", "scan_glossary",
    "translate_lines", "translated_word_counts", "take_rows",
]


def test_word_count_output_is_ordered(spark, tiny_dir):
    rows = jobs.word_count_job(spark, tiny_dir).collect()
    keys = [(-r.n, r.word) for r in rows]
    assert keys == sorted(keys)


def test_tokenizers_on_small_lines(spark):
    from pyspark.sql import functions as F
    from ledgerwise.functions.text import default_words, sentence_tokens, longest_consonant_run

    df = spark.createDataFrame([("Hello, world:  hello",), ("a,,b,. ",), ("",)], "line string")
    got = df.select(default_words("line").alias("d"), sentence_tokens("line").alias("s")).collect()
    assert got[0].d == ["hello", "world", "hello"]
    assert got[1].s == ["a", "", "b"]
    assert got[2].s == [] and got[2].d == []
    w = spark.createDataFrame([("strengths",), ("rhythm",), ("stand",), ("away",)], "w string")
    runs = [r[0] for r in w.select(longest_consonant_run("w")).collect()]
    assert runs == ["ngths", "thm", "st", ""]


def test_code_duration(spark):
    from ledgerwise.functions.codes import code_duration

    df = spark.createDataFrame([(".",), ("-",), ("--.-",), ("",)], "c string")
    assert [r[0] for r in df.select(code_duration("c")).collect()] == [1, 3, 10, 0]


def test_approx_vocabulary_within_tolerance(spark, sf_dir):
    got = {r.doc_id: r.distinct_words for r in jobs.approx_vocabulary_size(spark, sf_dir).collect()}
    _, exact = run_sql(sf_dir, r"""
        WITH w AS (SELECT doc_id, unnest(regexp_split_to_array(lower(line), '[ .,;:\-?!@#$%&()"/\\]+')) AS word
                   FROM corpus_lines)
        SELECT doc_id, count(DISTINCT word) FROM w WHERE word <> '' GROUP BY ROLLUP (doc_id)""")
    assert set(got) == {d for d, _ in exact}
    for d, n in exact:
        assert abs(got[d] - n) <= 0.05 * n
