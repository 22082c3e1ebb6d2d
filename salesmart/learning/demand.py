"""Forecast monthly product demand as the product's share of its category's seasonal volume.

Most products have too few sales to estimate seasonality, so it is estimated per category:

* A category's forecast volume is its volume in the same month a year earlier, times recent
  chain-wide growth. Small categories are shrunk towards the chain-wide seasonal curve.
* A product's share is its fraction of category volume since its first sale, with exponentially
  more weight on recent months.
* The forecast is share times volume, rounded down to whole units. Sales counts are skewed, so
  this approximates the median, which minimises absolute error.

Months are indexed by ``age``: 1 is the month before the cutoff, 0 is the first forecast month.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import coalesce_zero
from salesmart.operators.frames import alias_columns, named_struct
from salesmart.operators.joins import join_dimension

HORIZON_MONTHS = 3
MONTHS_PER_YEAR = 12

# Exponential decay factor: each month's weight relative to the following month.
DECAY = 0.88

# Each category's curve is blended with the chain-wide curve, scaled to this many units a month.
SHRINKAGE_UNITS = 100

# Number of recent months used to compute year-over-year growth.
GROWTH_MONTHS = 6


def aggregate_monthly_units(
    order_lines: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Sum units sold per known product and month, with the category hash as ``family``."""
    if cutoff.day != 1:
        raise ValueError("The cut-off must be the first day of a month")
    age = (
        (cutoff.year - F.year("order_date")) * MONTHS_PER_YEAR
        + cutoff.month
        - F.month("order_date")
    )
    product_categories = products.select(
        "product_id", F.xxhash64("category").alias("family")
    )
    monthly_units = order_lines.groupBy("product_id", age.alias("age")).agg(
        F.sum("quantity").alias("units")
    )
    return monthly_units.join(product_categories, "product_id")


def _forecast_period(cutoff: date, months_ahead: int) -> Column:
    return F.date_format(F.add_months(F.lit(cutoff), months_ahead), "yyyy-MM")


def _year_over_year_growth(units_by_age: Mapping[int, int]) -> float:
    """Return recent units over prior-year units. The oldest month may be partial and is skipped."""
    ages = [
        age
        for age in range(1, GROWTH_MONTHS + 1)
        if age + MONTHS_PER_YEAR < max(units_by_age)
    ]
    prior_year_units = sum(units_by_age.get(age + MONTHS_PER_YEAR, 0) for age in ages)
    return (
        sum(units_by_age.get(age, 0) for age in ages) / prior_year_units
        if prior_year_units
        else 1.0
    )


def forecast(
    monthly_units: DataFrame, cutoff: date, months: int = HORIZON_MONTHS
) -> DataFrame:
    """Return ``forecast_units`` per ``period`` for each product, using only pre-cutoff sales."""
    if not 1 <= months <= MONTHS_PER_YEAR:
        raise ValueError("Forecasts reach from one month to a year ahead")
    history = monthly_units.filter("age >= 1")
    units_by_age = dict(history.groupBy("age").sum("units").collect()) or {
        1: 1
    }  # One row per month.
    scale = SHRINKAGE_UNITS / fmean(units_by_age.values())
    prior_curve = F.map_from_arrays(
        F.lit(list(units_by_age)), F.lit([n * scale for n in units_by_age.values()])
    )

    category_curves = (
        history.groupBy("family", "age")
        .agg(F.sum("units").alias("units"))
        .groupBy("family")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("age", "units"))).alias("curve")
        )
    )
    product_sales = history.groupBy("product_id", "family").agg(
        *alias_columns(
            sold=F.sum(F.col("units") * F.pow(DECAY, "age")), first_age=F.max("age")
        )
    )

    def smoothed_volume(age: Column) -> Column:
        return coalesce_zero(F.try_element_at("curve", age)) + coalesce_zero(
            F.try_element_at(prior_curve, age)
        )

    exposure = F.aggregate(
        F.sequence(F.lit(1), "first_age"),
        F.lit(0.0),
        lambda acc, age: acc + smoothed_volume(age) * F.pow(DECAY, age),
    )

    def predict_month(months_ahead: int) -> Column:
        has_prior_year = MONTHS_PER_YEAR - months_ahead < max(units_by_age)
        reference_age, growth = (
            (MONTHS_PER_YEAR - months_ahead, _year_over_year_growth(units_by_age))
            if has_prior_year
            else (min(units_by_age), 1.0)
        )
        expected_units = F.round(
            F.col("share") * smoothed_volume(F.lit(reference_age)) * growth, 6
        )
        return named_struct(
            period=_forecast_period(cutoff, months_ahead),
            forecast_units=F.floor(expected_units) * 1.0,
        )

    return (
        join_dimension(product_sales, category_curves, "family")
        .withColumn("share", coalesce_zero(F.try_divide("sold", exposure)))
        .select("product_id", F.inline(F.array(*map(predict_month, range(months)))))
    )


def backtest(
    monthly_units: DataFrame, cutoff: date, months: int = HORIZON_MONTHS
) -> DataFrame:
    """Join the forecast to actual sales and a naive baseline that repeats the last month."""

    def sum_units_at(age: int) -> Column:
        return coalesce_zero(F.sum(F.when(F.col("age") == age, F.col("units"))))

    outcomes = (
        named_struct(
            period=_forecast_period(cutoff, n),
            actual_units=sum_units_at(-n),
            baseline_units=sum_units_at(1),
        )
        for n in range(months)
    )
    return (
        monthly_units.groupBy("product_id")
        .agg(F.array(*outcomes).alias("outcomes"))
        .select("product_id", F.inline("outcomes"))
        .join(forecast(monthly_units, cutoff, months), ["product_id", "period"])
    )
