"""Join helpers and the join-shaped operators (band join, code joins, cross product)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count we are willing to copy to every task.  Above it, joins shuffle both
# sides and let adaptive execution split skewed partitions.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after counting it: the hint never rests on a guess.

    Use for dimension-like inputs (dictionaries, vertex lists, code tables) whose size is
    not fixed by construction.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def lookup(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` with the columns that ``table`` holds for their ``keys`` (one row for each).

    ``table`` is usually an aggregate by the same keys and so lies dealt by them already.
    The join also compares a hash of the keys, which makes Spark shuffle both sides: only
    then can adaptive execution split the rows of a busy key over several tasks.  A table
    that turns out small enough is broadcast instead.
    """
    hashed = F.xxhash64(*keys).alias("_keys")
    joined = rows.select("*", hashed).join(table.select("*", hashed), [*keys, "_keys"], how)
    return joined.drop("_keys")


def age_band_pairs(people: DataFrame, lo: int = 0, hi: int = 5,
                   key: str = "person_id", slices: int = 16) -> DataFrame:
    """Every (man, woman) pair with ``lo <= man.age - woman.age <= hi``.

    A literal BETWEEN plans a nested-loop join over all pairs.  Instead each man is
    expanded to the ``hi - lo + 1`` woman ages that qualify and joined on age.  There are
    only about a hundred ages, so the women of each age are dealt over ``slices`` and every
    man meets each slice: the pairs of one age come from as many tasks.  Both sides are
    shuffled: the expanded men are far more rows than their table's size tells, too many to
    gather and copy to every task.
    """
    men = (people.where(F.col("sex") == "M").where(F.col("age").isNotNull())
           .select(F.col(key).alias("m_id"), F.col("name").alias("m_name"), F.col("age").alias("m_age"))
           .withColumn("f_age", F.explode(F.sequence(F.col("m_age") - hi, F.col("m_age") - lo)))
           .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))))
    women = (people.where(F.col("sex") == "F").where(F.col("age").isNotNull())
             .select(F.col(key).alias("f_id"), F.col("name").alias("f_name"), F.col("age").alias("f_age"),
                     F.pmod(F.xxhash64(key), F.lit(slices)).cast("int").alias("slice")))
    return (men.hint("merge").join(women, ["f_age", "slice"])
               .select("m_id", "m_name", "m_age", "f_id", "f_name", F.col("f_age").cast("int")))


def band_partner_counts(people: DataFrame, lo: int = 0, hi: int = 5,
                        key: str = "person_id") -> DataFrame:
    """``key, n_pairs``: how many band partners each person has, without listing pairs.

    Counts partners per age first (one row per age), then each person looks up the
    ``hi - lo + 1`` ages of the other sex: the work is linear in the table.
    """
    valid = people.where(F.col("age").isNotNull() & F.col("sex").isin("M", "F"))
    per_age = valid.groupBy("sex", "age").agg(F.count(F.lit(1)).alias("n"))
    offsets = F.sequence(F.lit(lo), F.lit(hi))
    wanted = (valid.select(key, "sex", "age", F.explode(offsets).alias("d"))
              .select(key,
                      F.when(F.col("sex") == "M", F.lit("F")).otherwise(F.lit("M")).alias("other"),
                      F.when(F.col("sex") == "M", F.col("age") - F.col("d"))
                       .otherwise(F.col("age") + F.col("d")).alias("other_age")))
    matched = wanted.join(per_age.withColumnRenamed("sex", "other").withColumnRenamed("age", "other_age"),
                          ["other", "other_age"], "left")
    counts = matched.groupBy(key).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_pairs"))
    return people.select(key).join(counts, key, "left").select(
        key, F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"))


def cross_product(a: DataFrame, b: DataFrame) -> DataFrame:
    """Every pair of rows of ``a`` and ``b`` (the Cartesian product is the result asked for).

    The right side is broadcast when its counted size allows, so the left side is never
    shuffled.
    """
    return a.crossJoin(broadcast_if_small(b))
