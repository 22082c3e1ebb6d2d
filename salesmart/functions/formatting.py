"""Locale-independent number formatting for business reports. Nulls are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import round_to_decimal


def grouped(value: Column | str) -> Column:
    """Format as an integer with comma thousands separators, rounding half to even."""
    return F.format_number(value, 0)


def dollars_and_cents(value: Column | str) -> Column:
    """Format as dollars and cents, e.g. '$1,234.50'."""
    return F.concat(F.lit("$"), F.format_number(value, 2))


def whole_dollars(value: Column | str) -> Column:
    """Format as whole dollars, e.g. '$1,234' or '$-1,235'. Negatives rounded to 0 keep the sign."""
    return F.concat(F.lit("$"), grouped(value))


def percentage(value: Column | str) -> Column:
    """Format as a percentage with one decimal place, e.g. '-3.0%'."""
    return F.concat(round_to_decimal(value, 1).cast("string"), F.lit("%"))


def days(value: Column | str) -> Column:
    """Format as a duration in days, e.g. '42 days'."""
    return F.concat(round_to_decimal(value, 0).cast("string"), F.lit(" days"))
