"""People jobs: registered functions, band pairs, sampling and small relational examples."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...operators import joins as J
from ...operators import udfs as U
from ...sources.tables import read_table


def _people(spark, data_dir):
    return read_table(spark, data_dir, "people")


def _view(df: DataFrame, stem: str) -> str:
    name = f"{stem}_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(name)
    return name


def name_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's name length through a registered SQL function."""
    fn = U.register_name_length(spark)
    view = _view(_people(spark, data_dir), "people")
    return spark.sql(f"SELECT person_id, name, {fn}(name) AS length FROM {view}")


def teen_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boolean teen flag from a registered function, called from SQL."""
    fn = U.register_is_teen(spark)
    view = _view(_people(spark, data_dir), "people")
    return spark.sql(f"SELECT person_id, name, {fn}(age) AS teen FROM {view}")


def teen_flag_dsl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same flag, calling the registered function by name from the DataFrame API."""
    fn = U.register_is_teen(spark)
    return _people(spark, data_dir).select("person_id", "name", U.call_registered(fn, "age").alias("teen"))


def teen_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """'y' / 'n' teen indicator from an unregistered (pandas) user function."""
    return _people(spark, data_dir).select("person_id", "name", U.teen_indicator_udf("age").alias("teen"))


def teen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """People aged 13 to 19, selected with a boolean user function as the predicate."""
    return _people(spark, data_dir).where(U.is_teen_udf("age")).select("person_id", "name", "sex", "age")


def age_band_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every man paired with every woman 0 to 5 years younger."""
    return J.age_band_pairs(_people(spark, data_dir), 0, 5)


def people_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """People with teen flags and band-partner counts, from a view and a registered function."""
    people = _people(spark, data_dir)
    fn = U.register_is_teen(spark)
    pairs = J.band_partner_counts(people, 0, 5)
    view = _view(people.join(pairs, "person_id", "left"), "people")
    return spark.sql(f"""
        SELECT person_id, name, age, {fn}(age) AS teen,
               CASE WHEN {fn}(age) THEN 'y' WHEN NOT {fn}(age) THEN 'n' END AS teen_yn,
               coalesce(n_pairs, 0) AS n_pairs
        FROM {view}""")


def people_dsl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DataFrame form of :func:`people_sql_job` (same rows)."""
    people = _people(spark, data_dir)
    fn = U.register_is_teen(spark)
    teen = U.call_registered(fn, "age")
    return (people.join(J.band_partner_counts(people, 0, 5), "person_id", "left")
            .select("person_id", "name", "age", teen.alias("teen"),
                    F.when(teen, "y").when(~teen, "n").alias("teen_yn"),
                    F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs")))


def prefix_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person id as a '#'-prefixed label."""
    return _people(spark, data_dir).select(
        "person_id", F.concat(F.lit("#"), F.col("person_id").cast("string")).alias("label"))


def sample_rows(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Exactly ``n`` people chosen without replacement, reproducible from ``seed``.

    Rows are ordered by a seeded 64-bit hash of their key and the first n kept: a
    per-task top-n, no full sort, and the same seed always selects the same rows.
    """
    people = _people(spark, data_dir)
    return (people.orderBy(F.xxhash64(F.lit(seed), F.col("person_id")), F.col("person_id"))
                  .limit(n).select("person_id", "name", "sex", "age"))


def sum_of_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of ages, sum of squared ages, and the same sum over odd ages."""
    age = F.col("age").cast("bigint")
    return _people(spark, data_dir).agg(
        F.count("age").alias("n"), F.sum(age * age).alias("sq_all"),
        F.sum(F.when(age % 2 != 0, age * age)).alias("sq_odd"))


def cross_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered pair of letter-code rows with the two codes joined by a space."""
    codes = read_table(spark, data_dir, "letter_codes")
    a = codes.select(F.col("letter").alias("a_letter"), F.col("code").alias("a_code"))
    b = codes.select(F.col("letter").alias("b_letter"), F.col("code").alias("b_code"))
    return J.cross_product(a, b).select("a_letter", "b_letter",
                                        F.concat_ws(" ", "a_code", "b_code").alias("code"))
