"""Hand-made cases for line validation, batch replay and approximate counts (all made up)."""

import os

from pyspark.sql import functions as F

from ledgerwise.plans.streams import translation_stream
from ledgerwise.plans.text import approx_vocabulary_size
from ledgerwise.sources.json_lines import parse_json_lines, rejected_json_lines
from ledgerwise.streaming.replay import BatchReplay


def test_json_lines_that_do_not_fit(spark):
    good = ['{"date": "2024-01-02", "desc": "a", "amount": -1.5}', '{"amount": 3, "memo": {"x": 1}, "desc": "é\\u00e9", "date": "x"}',
            '{"date": "d", "desc": "", "amount": 1e3}']
    bad = ['{"date": 20240102, "desc": "a", "amount": 1}', '{"date": "d", "desc": {"a": 1}, "amount": 1}', '{"date": "d", "desc": true, "amount": 1}',
           '{"date": "d", "desc": "a", "amount": "NaN"}', '{"date": "d", "desc": "a", "amount": NaN}', "{'date': 'd', 'desc': 'a', 'amount': 1}",
           '{"date": "d", "desc": "a", "amount": 1} tail', '{"date": "d", "desc": "a", "amount": 1', '{"date": "d", "desc": "a"}', "", "[1]", None, '{"date": "d", "desc": "a", "amount": 1}, {}',
           '{"date": "d", "desc": "a", "amount": null}', '{"date": "d", "desc": "a", "amount": "2"}']
    lines = spark.createDataFrame(list(enumerate(good + bad)), "line_id long, line string")
    assert sorted(r["line_id"] for r in parse_json_lines(lines).collect()) == [0, 1, 2]
    assert sorted(r["line_id"] for r in rejected_json_lines(lines).collect()) == list(range(3, 3 + len(bad)))
    assert {r["amount"] for r in parse_json_lines(lines).collect()} == {-1.5, 3.0, 1000.0}


def test_a_batch_of_many_files_arrives_in_one_trigger(spark, tmp_path):
    rows = spark.range(0, 400, 1, 5).select("id", (F.col("id") % 4).alias("batch_no"))
    seen = {}

    def replay():
        return BatchReplay(rows, "batch_no", str(tmp_path))

    def start():
        def keep(df, epoch):
            seen[epoch] = sorted((r["batch_no"], r["count"]) for r in df.groupBy("batch_no").count().collect())
        return (source.stream().writeStream.foreachBatch(keep)
                .option("checkpointLocation", os.path.join(tmp_path, "checkpoint")).start())

    source = replay()
    source.run(start, stop_after=1)
    source = replay()
    source.run(start)
    assert [x for x in seen.values() if x] == [[(b, 100)] for b in range(4)]


def test_translation_goes_on_after_a_restart(spark, stream_dir, tmp_path):
    lines = spark.read.parquet(f"{stream_dir}/corpus_lines.parquet").count()
    for _ in range(2):
        assert translation_stream(spark, stream_dir, str(tmp_path)).count() == lines


def test_short_books_are_counted_exactly(spark, tmp_path):
    rows = [(n, 1, " ".join(f"{chr(97 + n % 26)}{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(n))) for n in range(1, 60)]
    spark.createDataFrame(rows, "doc_id long, line_no int, line string").write.parquet(f"{tmp_path}/corpus_lines.parquet")
    got = {r["doc_id"]: r["distinct_words"] for r in approx_vocabulary_size(spark, str(tmp_path)).collect()}
    assert all(got[n] == n for n in range(1, 60))
