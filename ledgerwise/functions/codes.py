"""Dot/dash letter codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_duration(code) -> Column:
    """1 per dot plus 3 per dash; every other character adds nothing."""
    c = _col(code)
    dots = F.length(F.regexp_replace(c, r"[^.]", ""))
    dashes = F.length(F.regexp_replace(c, r"[^-]", ""))
    return (dots + F.lit(3) * dashes).cast("int")
