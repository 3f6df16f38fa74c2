"""The translation glossary: raw ``source<TAB>target`` lines to a lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAB = "\t"


def parse_glossary(lines: DataFrame, line_col: str = "line", order_col: str = "line_no") -> DataFrame:
    """``source, target, line_no``: one row per distinct source, the last line winning.

    Comment lines (``#`` first) and lines without a tab are skipped; the source is the
    text before the first tab, the target the text after it up to a second tab.
    Neither is trimmed or case-folded, and an empty source is skipped.
    """
    line = F.col(line_col)
    valid = lines.where(~line.startswith("#") & (F.instr(line, TAB) > 0))
    after_tab = F.expr(f"substr({line_col}, instr({line_col}, '\\t') + 1)")
    parsed = valid.select(F.substring_index(line, TAB, 1).alias("source"),
                          F.substring_index(after_tab, TAB, 1).alias("target"),
                          F.col(order_col).alias("line_no"))
    parsed = parsed.where(F.col("source") != "")
    latest = F.max_by(F.struct("target", "line_no"), "line_no")
    return (parsed.groupBy("source").agg(latest.alias("w"))
                  .select("source", F.col("w.target").alias("target"), F.col("w.line_no").alias("line_no")))



def read_glossary_file(spark, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read glossary files (``source<TAB>target`` lines, ``#`` comments) in ``encoding``.

    The CSV reader decodes the file; each line becomes one row, numbered in file order
    (ids increase with the position in the file), and :func:`parse_glossary` applies
    the same rules as for the table form, so the last entry for a source wins.
    """
    raw = (spark.read.option("encoding", encoding).option("sep", "\u0000").option("quote", "")
                .option("escape", "").option("lineSep", "\n").schema("line string").csv(path))
    numbered = raw.where(F.col("line").isNotNull()).withColumn("line_no", F.monotonically_increasing_id())
    return parse_glossary(numbered)
