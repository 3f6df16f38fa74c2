"""Token counts of documents, kept in a cache keyed by digests of content and tokenizer.

A text that was counted before, in this table or in an earlier run, is never encoded again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.settings import tokenizer_path
from ledgerwise.llm.tokens import SPACED, PieceCache, digest, in_batches, load, read_tokenizer, text_rows
from ledgerwise.session import new_work_dir

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"
_PACKED = pa.schema([("content", pa.string()), ("packed", pa.binary())])
_COUNTED = pa.schema([("content", pa.string()), ("n_tokens", pa.int64())])


def single_spaces(text: Column) -> Column:
    """Runs of spaces, tabs and line ends count as one space; for tokenizers that drop white space."""
    return F.regexp_replace(text, "[ \\t\\n\\r]+", " ")


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first text of each digest in this task, compressed for the shuffle."""
    seen, packer = set(), zstandard.ZstdCompressor(level=1)

    def rows():
        for content, text in text_rows(batches):
            if content not in seen:
                seen.add(content)
                yield content, packer.compress(text.encode("utf-8", "replace"))

    yield from in_batches(rows(), _PACKED, lambda row: len(row[1]) + 64)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str,
                 normalise: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """Tokens of every whole text, as the tokenizers library counts them without added tokens.

    ``cache_dir`` is a Parquet folder that may not exist yet; distinct new texts are encoded and
    appended to it.  ``normalise`` may map texts to one form only where that leaves their count
    unchanged.  Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``.  A
    null text counts as an empty one.  Jobs that append at the same time may store a count
    twice, which changes no result.
    """
    spark = docs.sparkSession
    source = read_tokenizer(tokenizer_file)
    version = digest(source)
    shared = spark.sparkContext.broadcast(source)

    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), normalise(text).alias("text"))
    keyed = keyed.select("doc_id", "n_bytes", F.sha2("text", 256).alias("content"), "text")

    def cached() -> DataFrame:
        found = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
        return found.where(F.col("tokenizer") == version).groupBy("content").agg(F.first("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(shared.value)
        cache = PieceCache.shared(("count", version), lambda: lambda pieces: [
            len(e.ids) for e in tokenizer.encode_batch(pieces, add_special_tokens=False)])
        seen, unpacker = set(), zstandard.ZstdDecompressor()

        def rows():
            for content, packed in text_rows(batches):
                if content not in seen:
                    seen.add(content)
                    yield content, sum(cache.of(SPACED.findall(unpacker.decompress(packed).decode())))

        yield from in_batches(rows(), _COUNTED, lambda row: 80)

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    misses = keyed.select("content", "text").join(cached().select("content"), "content", "left_anti")
    misses = misses.mapInArrow(_first_copies, "content string, packed binary").repartition("content")
    (misses.mapInArrow(encode, "content string, n_tokens long")
     .select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_dir))
    return keyed.drop("text").join(cached(), "content").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark, data_dir: str, tokenizer_file: str | None = None, cache_dir: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed a model's window of ``limit`` tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counted = count_tokens(docs, tokenizer_file or tokenizer_path("word_bpe_49k.json"),
                           cache_dir or new_work_dir(spark, "token-counts"), single_spaces)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
