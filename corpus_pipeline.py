"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the stage before it
kept; :func:`run` stores what a stage returns and hands the stored table to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.columns import column, unused_name
from ledgerwise.llm.components import stored
from ledgerwise.llm.jaccard_join import jaccard_components
from ledgerwise.llm.packing import pack
from ledgerwise.llm.pii import sanitise
from ledgerwise.llm.settings import tokenizer_path
from ledgerwise.llm.toxicity import may_learn, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, with all their columns.

    A document without text is scored as an empty one; repeated rows stay or go together."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    others = F.struct(*(column(c) for c in docs.columns if c != "text")).alias("document")
    scored = score_toxicity(docs.select(others, "doc_id", "text"), labels, may_learn(), ("document", "text"))
    return scored.where("predicted = 0").select(
        *(F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest ``doc_id``.

    Documents without words stay, as do rows without ``doc_id`` that resemble no numbered one;
    repeated rows become one."""
    groups = jaccard_components(docs, words=5, percent=80)
    kept_id = unused_name(docs)
    kept = groups.where(F.equal_null("doc_id", "component_id")).select(F.col("doc_id").alias(kept_id)).distinct()
    return docs.join(kept, F.equal_null("doc_id", kept_id), "left_semi").dropDuplicates(["doc_id", "text"])


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without personal data; repeated rows are masked alike, a null text becomes empty."""
    return sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their token ids and their place in the training sequences.

    A null text counts as an empty one; repeated rows are packed each."""
    return pack(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
