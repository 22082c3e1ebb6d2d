"""Reports over the product mart."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import MONEY_TYPE, round_to_decimal
from salesmart.functions.retail import realised_margin
from salesmart.operators.frames import alias_columns, named_struct
from salesmart.operators.joins import join_null_safe
from salesmart.operators.quantiles import QUARTILES, cumulative_counts, quartiles
from salesmart.operators.ranking import summary_row_number, top_n, with_row_number

PRODUCT_ATTRIBUTE_COLUMNS = ("product_id", "product_name", "category", "brand")
PRODUCT_MEASURE_COLUMNS = (
    "list_price",
    "cost",
    "units_sold",
    "gross_revenue",
    "gross_profit",
    "avg_discount_pct",
)
RANKING_METRICS = (
    "gross_revenue",
    "gross_profit",
    "units_sold",
    "margin_pct_actual",
    "avg_discount_pct",
)

# Box plot whiskers extend at most this many interquartile ranges (IQR) beyond Q1 and Q3.
WHISKER_IQR_MULTIPLIER = Decimal("1.5")


def compute_margins(product_mart: DataFrame) -> DataFrame:
    """Return product attributes and measures with ``margin_pct_actual``, the post-discount margin."""
    return product_mart.select(
        *PRODUCT_ATTRIBUTE_COLUMNS,
        *PRODUCT_MEASURE_COLUMNS,
        realised_margin().alias("margin_pct_actual"),
    )


def with_revenue_rank(products_df: DataFrame) -> DataFrame:
    """Add a ``position`` column that ranks products by descending revenue."""
    return with_row_number(products_df, [F.desc("gross_revenue"), "product_id"])


def ranked_by_revenue(product_mart: DataFrame) -> DataFrame:
    """Return the output of ``compute_margins`` with each product's revenue rank."""
    return with_revenue_rank(compute_margins(product_mart))


def best_by_metric(
    product_mart: DataFrame, metrics: Sequence[str] = RANKING_METRICS, count: int = 25
) -> DataFrame:
    """Return the top ``count`` products per metric, breaking ties by higher revenue."""
    metric_structs = (
        named_struct(metric=F.lit(name), metric_value=F.col(name).cast(MONEY_TYPE))
        for name in metrics
    )
    unpivoted_df = (
        compute_margins(product_mart)
        .select(
            *PRODUCT_ATTRIBUTE_COLUMNS,
            "gross_revenue",
            F.inline(F.array(*metric_structs)),
        )
        .filter(F.col("metric_value").isNotNull())
    )
    order_by = [F.desc("metric_value"), F.desc("gross_revenue"), "product_id"]
    return top_n(unpivoted_df, order_by, count, within=["metric"]).select(
        "metric",
        "position",
        *PRODUCT_ATTRIBUTE_COLUMNS,
        "metric_value",
        "gross_revenue",
    )


def category_profit(product_mart: DataFrame) -> DataFrame:
    """Aggregate revenue, profit and units per category, ranked by revenue rounded to whole units."""
    revenue_rank = summary_row_number(
        F.desc("gross_revenue"), F.asc_nulls_last("category")
    )
    return (
        product_mart.groupBy("category")
        .agg(
            *alias_columns(
                gross_revenue=round_to_decimal(F.sum("gross_revenue"), 0),
                gross_profit=round_to_decimal(F.sum("gross_profit"), 0),
                units_sold=F.sum("units_sold"),
            )
        )
        .withColumn("position", revenue_rank)
    )


def margin_box_plot(product_mart: DataFrame) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of realised margins per category."""
    margin = F.col("margin_pct_actual")
    counts_df = cumulative_counts(
        compute_margins(product_mart), "margin_pct_actual", ["category"]
    )
    quartiles_df = counts_df.groupBy("category").agg(*quartiles("margin_pct_actual"))
    max_whisker_length = (F.col("q3") - F.col("q1")) * F.lit(WHISKER_IQR_MULTIPLIER)
    is_inlier = margin.between(
        F.col("q1") - max_whisker_length, F.col("q3") + max_whisker_length
    )
    return (
        join_null_safe(counts_df, quartiles_df, ["category"])
        .groupBy("category")
        .agg(
            F.sum("rows").alias("product_count"),
            *(F.max(name).cast("double").alias(name) for name in QUARTILES),
            *alias_columns(
                whisker_low=F.min(F.when(is_inlier, margin)),
                whisker_high=F.max(F.when(is_inlier, margin)),
                outlier_count=F.sum(F.when(is_inlier, 0).otherwise(F.col("rows"))),
            ),
        )
    )


def loss_makers(product_mart: DataFrame) -> DataFrame:
    """Return products with negative gross profit. Break-even products are excluded."""
    return product_mart.filter(F.col("gross_profit") < 0).select(
        *PRODUCT_ATTRIBUTE_COLUMNS, *PRODUCT_MEASURE_COLUMNS
    )
