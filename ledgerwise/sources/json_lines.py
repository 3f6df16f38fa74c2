"""JSON-lines transactions parsed with a declared schema.

A line fits when it is one complete JSON object whose ``date`` and ``desc`` are strings
and whose ``amount`` is a JSON number.  Key order and extra keys do not matter, and
escapes are decoded by the parser.  A quoted, null or missing amount, a truncated
object or an empty line does not fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TX_JSON_SCHEMA = "date string, desc string, amount double"
_NUMBER = r"^(BIGINT|DOUBLE|FLOAT|DECIMAL\(.*)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_record(line) -> Column:
    """The three fields, or null where the line does not fit.  A variant keeps each value's own
    type, so a number in quotes or an object in place of a text is not taken for one.  The line is read
    as the only item of a list, since the parser ignores what follows a complete value."""
    parsed = F.try_parse_json(F.concat(F.lit("["), _col(line), F.lit("]")))

    def kind(path: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))

    good = (kind("$[0].date") == "STRING") & (kind("$[0].desc") == "STRING") & kind("$[0].amount").rlike(_NUMBER) & kind("$[1]").isNull()
    return F.when(good, F.struct(*(F.try_variant_get(parsed, f"$[0].{name}", type_).alias(name)
                                   for name, type_ in (c.split() for c in TX_JSON_SCHEMA.split(", ")))))


def fits(rec: Column) -> Column:
    return F.coalesce(rec.isNotNull() & rec["date"].isNotNull() & rec["desc"].isNotNull()
                      & rec["amount"].isNotNull(), F.lit(False))


def parse_json_lines(lines: DataFrame, line_col: str = "line", keep=("line_id",)) -> DataFrame:
    """Fitting lines as ``keep + date, desc, amount``."""
    rec = json_record(line_col)
    return (lines.select(*keep, rec.alias("r")).where(fits(F.col("r")))
                 .select(*keep, "r.date", "r.desc", "r.amount"))


def rejected_json_lines(lines: DataFrame, line_col: str = "line", keep=("line_id",)) -> DataFrame:
    """Lines that do not fit, as ``keep + line``."""
    rec = json_record(line_col)
    return lines.where(~fits(rec)).select(*keep, F.col(line_col).alias("line"))


def scan_json_lines(lines: DataFrame, quarantine_dir: str | None = None, line_col: str = "line",
                    keep=("line_id",)) -> DataFrame:
    """Parse JSON lines; write the lines that don't fit to ``quarantine_dir``."""
    if quarantine_dir is not None:
        rejected_json_lines(lines, line_col, keep).write.mode("overwrite").parquet(quarantine_dir)
    return parse_json_lines(lines, line_col, keep)


def read_json_file(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines files with the declared transaction schema (no inference)."""
    return spark.read.schema(TX_JSON_SCHEMA).option("mode", "PERMISSIVE").json(path)
