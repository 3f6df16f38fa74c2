"""Money, date and alert arithmetic as built-in Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"

# A plain decimal number: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"[+-]?[0-9]+(?:\.[0-9]+)?"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(date) -> Column:
    """ISO booking date, or null when the text is null or not ``yyyy-MM-dd``."""
    return F.try_to_date(_col(date), ISO_DATE)


def month_of(day) -> Column:
    return F.date_format(_col(day), "yyyy-MM")


def round_half_up(amount) -> Column:
    """Round to a whole unit with halves going up: -0.5 -> 0, -2.5 -> -2."""
    return F.floor(_col(amount) + F.lit(0.5)).cast("bigint")


def side_of(amount) -> Column:
    """'credit' for positive, 'debit' for negative; zero and null are neither."""
    a = _col(amount)
    return F.when(a > 0, F.lit("credit")).when(a < 0, F.lit("debit"))


def safe_mean(total, n) -> Column:
    """total / n, or 0 when there is nothing to average."""
    return F.coalesce(F.try_divide(_col(total), _col(n).cast("double")), F.lit(0.0))


def exceeds_mean(amount, mean, factor: float) -> Column:
    """|amount| > factor * |mean|."""
    return F.abs(_col(amount)) > F.lit(factor) * F.abs(_col(mean))


def pct_of_mean(amount, mean) -> Column:
    """floor(100 * |amount / mean|) as a whole percentage."""
    return F.floor(F.lit(100.0) * F.abs(F.try_divide(_col(amount), _col(mean)))).cast("bigint")


# Amounts as exact decimals.  Products and sums of this type keep all six places.
EXACT_AMOUNT = "decimal(22,6)"


def exact(amount) -> Column:
    """The amount as the decimal number it is written as, so that sums and ties are exact."""
    return _col(amount).cast(EXACT_AMOUNT)


def _hundredfold(amount, n) -> Column:
    return F.abs(exact(amount)) * F.lit(100) * _col(n).cast("decimal(11,0)")


def exceeds_exact_mean(amount, total, n, percent: int) -> Column:
    """Whether ``|amount|`` is above ``percent`` hundredths of ``|total / n|``, without rounding;
    ``total`` is a sum of exact amounts."""
    return _hundredfold(amount, n) > F.lit(percent) * F.abs(_col(total))


def pct_of_exact_mean(amount, total, n) -> Column:
    """floor(100 * |amount / (total / n)|) without rounding; null where the total is zero."""
    whole = F.call_function("div", _hundredfold(amount, n), F.nullif(F.abs(_col(total)), F.lit(0)))
    return whole.cast("bigint")
