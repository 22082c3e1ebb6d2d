"""Exact decimal arithmetic. Results are rounded once, half away from zero (HALF_UP)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def as_column(value: Column | str) -> Column:
    """Convert a column name or expression to a Column."""
    return F.col(value) if isinstance(value, str) else value


def round_to_decimal(value: Column | str, scale: int) -> Column:
    """Round an integer or decimal by casting it to ``decimal(18, scale)``."""
    return as_column(value).cast(f"decimal(18,{scale})")


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Aggregate: return the sum as ``MONEY_TYPE``, or 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TYPE)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Divide integers or decimals and round the exact quotient; null for a zero denominator.

    Decimal division rounds its own result, so rounding it again risks a double rounding error.
    Integer division instead truncates the quotient one digit past ``scale``, which is enough
    for the final rounding to be correct.
    """
    digits = scale + 1
    divisor = as_column(denominator)
    truncated = F.call_function(
        "div", as_column(numerator) * 10**digits, F.when(divisor != 0, divisor)
    )
    return round_to_decimal(truncated * F.lit(Decimal(1).scaleb(-digits)), scale)


def rounded_mean(value: Column | str, scale: int) -> Column:
    """Aggregate: return the exact mean of the non-null values, rounded to ``scale`` places."""
    return rounded_ratio(F.sum(value), F.count(value), scale)


def percent(part: Column | str, total: Column | str, scale: int = 1) -> Column:
    """Return ``100 * part / total`` rounded to ``scale`` places, or null if the total is zero."""
    return rounded_ratio(as_column(part) * 100, total, scale)
