"""Reports over the revenue mart, which has one row per month and category."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import (
    MONEY_TYPE,
    money_sum,
    percent,
    round_to_decimal,
)
from salesmart.functions.dates import period_label
from salesmart.model import CATEGORIES
from salesmart.operators.cleaning import violates_rule
from salesmart.operators.frames import alias_columns
from salesmart.operators.ranking import summary_row_number, over_summary_rows


def monthly_series(revenue: DataFrame) -> DataFrame:
    """Return monthly revenue with period labels and ``stack_base``, the stacked bar offset."""
    month_window = Window.partitionBy("year", "month").orderBy(
        F.asc_nulls_last("category")
    )
    cumulative_revenue = F.sum("gross_revenue").over(month_window)
    return revenue.select(
        period_label().alias("period"),
        "category",
        "year",
        "month",
        "num_orders",
        "gross_revenue",
        round_to_decimal("gross_revenue", 0).alias("revenue_rounded"),
        (cumulative_revenue - F.col("gross_revenue"))
        .cast(MONEY_TYPE)
        .alias("stack_base"),
    )


def monthly_matrix(
    revenue: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Pivot monthly revenue by category, summing unlisted and null categories into ``other``."""

    def sum_revenue_if(condition: Column) -> Column:
        return money_sum(F.when(condition, F.col("gross_revenue")))

    category = F.col("category")
    return revenue.groupBy(period_label().alias("period")).agg(
        *(
            sum_revenue_if(category == name).alias(
                "_".join(re.findall(r"\w+", name.lower()))
            )
            for name in categories
        ),
        sum_revenue_if(violates_rule(category.isin(*categories))).alias("other"),
    )


def monthly_growth(revenue: DataFrame) -> DataFrame:
    """Compute revenue growth over the previous month with sales, overall and per category."""
    month_keys = ["year", "month"]
    monthly_df = revenue.groupingSets(
        [month_keys, [*month_keys, "category"]], *month_keys, "category"
    ).agg(
        *alias_columns(
            scope=F.when(F.grouping("category") == 1, "total").otherwise("category"),
            revenue=money_sum("gross_revenue"),
        )
    )
    previous_revenue = F.lag("revenue").over(
        Window.partitionBy("scope", "category").orderBy(*month_keys)
    )
    scaled_delta = ((F.col("revenue") - previous_revenue) * 100).cast("double")
    return monthly_df.select(
        "scope",
        "category",
        period_label().alias("period"),
        "revenue",
        *alias_columns(
            previous_revenue=previous_revenue,
            mom_pct=F.try_divide(scaled_delta, previous_revenue.cast("double")),
        ),
    )


def category_shares(revenue: DataFrame) -> DataFrame:
    """Rank categories by revenue rounded to whole units and compute their share of the total."""
    total_revenue = round_to_decimal("revenue", 0)
    return (
        revenue.groupBy("category")
        .agg(money_sum("gross_revenue").alias("revenue"))
        .select(
            "category",
            *alias_columns(
                total_revenue=total_revenue,
                revenue_pct=percent("revenue", over_summary_rows(F.sum("revenue"))),
                position=summary_row_number(
                    total_revenue.desc(), F.asc_nulls_last("category")
                ),
            ),
        )
        .withColumn("in_top_five", F.col("position") <= 5)
    )


def best_category_of_last_month(revenue: DataFrame) -> DataFrame:
    """Return the category with the highest revenue in the latest month with sales."""
    return (
        revenue.orderBy(
            F.desc("year"),
            F.desc("month"),
            F.desc("gross_revenue"),
            F.asc_nulls_last("category"),
        )
        .limit(1)
        .select("year", "month", "category", "gross_revenue", "num_orders")
    )
