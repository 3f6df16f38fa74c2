"""Mix of sources with a given share of words each, drawn by weighted random keys.

A source that is wanted more often than it has words is taken in whole epochs first.  For the
rest of its target every document draws an exponential key, scaled down by its quality weight
(Efraimidis and Spirakis), and documents are taken in the order of their keys until the budget
is used up.  Keys follow from a seed and the document, so a mix can be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.llm.components import stored
from ledgerwise.operators.joins import lookup

#: Ranges that each source's keys are cut into; one range a source is sorted, the others only summed.
RANGES = 1 << 14


def count_words(text: Column) -> Column:
    """Runs of anything but space, tab, line ends, vertical tab and form feed; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``sizes`` (one row for each ``source``, with its ``source_size``) with the ``target`` of each.

    All targets add up to ``share`` of all sizes.  Sources in order, null last, get ``weights`` in
    turn; no target exceeds ``most`` times its source's size, and what is cut off there goes to
    the others by weight.  Sources fill up in the order of size by weight, so the level at which
    the others stop is found in one pass over the sources.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    full = F.lit(most) * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.lit(share) * F.sum("source_size").over(every) - full) / open_weight
    capped = F.lit(most) * F.col("source_size")
    levels = weighted.select("*", level.alias("level"), F.row_number().over(filling).alias("turn"))
    levels = levels.withColumn("open", F.col("level") * F.col("weight") <= capped)
    reached = F.min(F.when(F.col("open"), F.struct("turn", "level"))).over(every)["level"]
    return levels.select("source", "source_size", F.least(capped, F.coalesce(reached * F.col("weight"), capped)).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                quality: DataFrame | None = None, seed: int = 17) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for every row of ``docs``.

    ``size`` is the number of words and ``taken`` how many of them the mix takes, repeats counted.
    The last document that a source's budget reaches is cut, so targets are met to the word.
    ``quality`` has a positive ``weight`` for some ``doc_id``, each once; the chance of a document to be
    taken once more follows from it (1 for the others).  Rows without text have size 0; rows without source are a
    source of their own; repeated rows count each; an empty table gives an empty one.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), count_words(F.col("text")).alias("size"),
                       ((bits + 1) * F.lit(2.0 ** -53)).alias("drawn"))
    if quality is None:
        rows = rows.withColumn("weight", F.lit(1.0))
    else:
        rows = rows.join(quality.select("doc_id", F.col("weight").cast("double")), "doc_id", "left").fillna(1.0, ["weight"])
    rows = stored(rows.withColumn("key", -F.ln("drawn") / F.col("weight")).drop("drawn", "weight")
                  .withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * RANGES))
                  .withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))), "mix-sizes")

    ranges = stored(rows.groupBy("name", "range").agg(F.sum("size").alias("words"), F.first("source").alias("source")), "mix-ranges")
    sizes = ranges.groupBy("name").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    targets = source_targets(sizes.drop("name"), weights, share, most)
    targets = targets.withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = (targets.withColumn("epochs", epochs)
               .withColumn("budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")))

    earlier = Window.partitionBy("name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = (ranges.select("name", "range", "words", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
            .join(targets.select("name", "budget"), "name").where("before + words > budget")
            .groupBy("name").agg(F.min_by(F.struct("range", "before"), "range").alias("end")))
    plan = targets.join(ends, "name", "left").select(
        "name", "source_size", "target", "epochs", F.coalesce("end.range", F.lit(RANGES + 1)).alias("last"),
        (F.col("budget") - F.col("end.before")).alias("left"))

    planned = lookup(rows, plan, ["name"])
    in_order = Window.partitionBy("name").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    used = F.coalesce(F.sum("size").over(in_order), F.lit(0))
    at_end = planned.where("range = last").withColumn("more", F.greatest(F.lit(0), F.least("size", F.col("left") - used)))
    others = planned.where("range <> last").withColumn("more", F.when(F.col("range") < F.col("last"), F.col("size")).otherwise(0))
    return at_end.unionByName(others).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("more")).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes that is half as large again as the corpus.

    Documents labelled as good draw with a weight of 4, those labelled as poor and those without
    a label with a weight of 1.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    weight = F.when(F.col("quality") == 1, 4.0).otherwise(1.0)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs, quality=labels.select("doc_id", weight.alias("weight"))).drop("source")
