"""Shared business metric definitions. Expressions reference the data model's column names."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import MONEY_TYPE, percent

# Minimum and maximum allowed unit price of an order line, as multiples of the list price.
PRICE_BAND = (Decimal("0.949"), Decimal("1.001"))


def line_total() -> Column:
    """Return an order line's revenue after discount, rounded to cents before any aggregation."""
    return (F.col("unit_price") * F.col("quantity") * (1 - F.col("discount"))).cast(
        MONEY_TYPE
    )


def list_margin() -> Column:
    """Return a product's margin as a percentage of its list price."""
    return percent(F.col("price") - F.col("cost"), "price", 2).cast("decimal(5,2)")


def gross_profit() -> Column:
    """Return revenue minus the cost of units sold, using the product's current cost."""
    return (F.col("gross_revenue") - F.col("cost") * F.col("units_sold")).cast(
        MONEY_TYPE
    )


def realised_margin() -> Column:
    """Return a product's gross profit as a percentage of revenue, or null if it has no revenue."""
    return percent("gross_profit", "gross_revenue")


def is_unprofitable() -> Column:
    """Return whether a product's gross profit is zero or negative."""
    return F.col("gross_profit") <= 0


def price_band_side(band: tuple[Decimal, Decimal] = PRICE_BAND) -> Column:
    """Return 'below' or 'above' if the unit price is outside the list price band, else null."""
    min_price, max_price = (F.col("list_price") * F.lit(factor) for factor in band)
    return F.when(F.col("unit_price") < min_price, "below").when(
        F.col("unit_price") > max_price, "above"
    )


def rfm_segment() -> Column:
    """Map a customer's RFM scores (1 to 5) to a segment, using the first matching rule."""
    recency = F.col("r_score")
    frequency = F.col("f_score")
    monetary = F.col("m_score")
    min_rf_score = F.least(recency, frequency)
    max_rf_score = F.greatest(recency, frequency)
    return (
        F.when(min_rf_score >= 4, "Champions")
        .when(min_rf_score == 3, "Loyal")
        .when(recency >= 4, "Recent")
        .when(frequency >= 4, "Frequent")
        .when(monetary >= 4, "Big Spenders")
        .when(max_rf_score <= 2, "At Risk")
        .otherwise("Needs Attention")
    )
