"""Dashboard KPIs, filter options and chart data, all computed from the four marts.

Metrics are aggregated from mart rows: order counts are summed across categories, and
averages are unweighted means of the marts' precomputed averages.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import (
    coalesce_zero,
    round_to_decimal,
    rounded_mean,
    rounded_ratio,
)
from salesmart.functions.retail import is_unprofitable
from salesmart.operators.frames import (
    matches_selection,
    labels,
    alias_columns,
    combine_aggregates,
    union_all,
)
from salesmart.operators.ranking import summary_row_number, top_n


def revenue_kpis(revenue_mart: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return revenue, average order value, orders, units and the category count."""
    return revenue_mart.groupBy(*group_by).agg(
        *alias_columns(
            total_revenue=round_to_decimal(F.sum("gross_revenue"), 0),
            avg_order_value=rounded_mean("avg_order_value", 2),
            total_orders=F.sum("num_orders"),
            total_units=F.sum("units_sold"),
            num_categories=F.count_distinct("category"),
        )
    )


def customer_kpis(customer_mart: DataFrame) -> DataFrame:
    """Return the customer count, total and average spend, and the segment count."""
    return customer_mart.agg(
        *alias_columns(
            total_customers=F.count("*"),
            total_spend=round_to_decimal(F.sum("monetary"), 0),
            avg_ltv=rounded_mean("monetary", 2),
            num_segments=F.count_distinct("rfm_segment"),
        )
    )


def store_kpis(store_mart: DataFrame) -> DataFrame:
    """Return the number of stores with sales, and the maximum and average store revenue."""
    return store_mart.agg(
        *alias_columns(
            num_stores=F.count("*"),
            top_store_revenue=F.max("total_revenue"),
            avg_store_revenue=rounded_mean("total_revenue", 0),
        )
    )


def product_kpis(product_mart: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the counts of products with sales and unprofitable ones, and the average discount."""
    return product_mart.groupBy(*group_by).agg(
        *alias_columns(
            num_products=F.count("*"),
            negative_margin_products=F.count_if(is_unprofitable()),
            avg_discount_pct=rounded_mean("avg_discount_pct", 1),
        )
    )


def headline_figures(
    revenue_mart: DataFrame,
    store_mart: DataFrame,
    product_mart: DataFrame,
    customer_mart: DataFrame,
) -> DataFrame:
    """Return all KPIs in a single row."""
    return combine_aggregates(
        revenue_kpis(revenue_mart),
        customer_kpis(customer_mart),
        store_kpis(store_mart),
        product_kpis(product_mart),
    )


def kpis_by_selection(
    revenue_mart: DataFrame,
    product_mart: DataFrame,
    selections: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Compute revenue and product KPIs for each named category selection, in one pass per mart.

    An empty selection matches every row. A selection with no matches still gets an output row.
    """
    matches = (
        F.when(matches_selection("category", categories), name)
        for name, categories in selections.items()
    )
    selection = F.explode(F.array_compact(F.array(*matches)))
    group_by = ["selection"]
    return combine_aggregates(
        labels(revenue_mart.sparkSession, "selection", selections),
        revenue_kpis(revenue_mart.withColumn("selection", selection), group_by),
        product_kpis(product_mart.withColumn("selection", selection), group_by),
        by=group_by,
    ).select(
        "selection",
        "total_revenue",
        "total_orders",
        "avg_order_value",
        "total_units",
        coalesce_zero("negative_margin_products").alias("negative_margin_products"),
        "avg_discount_pct",
    )


def get_filter_options(mart: DataFrame, dimension: str) -> DataFrame:
    """Return the distinct values of a mart column, numbered in ascending order with nulls last."""
    values = mart.select(F.col(dimension).alias("value")).distinct()
    return values.select(
        *alias_columns(
            dimension=F.lit(dimension),
            position=summary_row_number(F.asc_nulls_last("value")),
        ),
        "value",
    )


def _in_thousands(amount: Column | str) -> Column:
    return rounded_ratio(amount, F.lit(1000), 1).alias("value")


def chart_points(
    revenue_mart: DataFrame,
    store_mart: DataFrame,
    product_mart: DataFrame,
    customer_mart: DataFrame,
    top_products: int = 10,
) -> DataFrame:
    """Return data for the five standard charts in long format, with revenue in thousands."""
    month = F.make_date("year", "month", F.lit(1)).cast("string")
    revenue = _in_thousands(F.sum("gross_revenue"))
    customer_count = round_to_decimal(F.count("*"), 1).alias("value")
    top_products_df = top_n(
        product_mart, [F.desc("gross_revenue"), "product_id"], top_products
    )
    charts = {
        "monthly_trend": revenue_mart.groupBy(month.alias("item")).agg(revenue),
        "category_revenue": revenue_mart.groupBy(F.col("category").alias("item")).agg(
            revenue
        ),
        "top_products": top_products_df.select(
            F.col("product_id").cast("string").alias("item"),
            *alias_columns(label=F.col("product_name"), series=F.col("category")),
            _in_thousands("gross_revenue"),
        ),
        "segment_counts": customer_mart.groupBy(F.col("rfm_segment").alias("item")).agg(
            customer_count
        ),
        "store_scatter": store_mart.select(
            F.col("store_id").cast("string").alias("item"),
            *alias_columns(label=F.col("store_name"), series=F.col("region")),
            _in_thousands("total_revenue"),
            "total_orders",
        ),
    }
    points = union_all(
        df.withColumn("chart", F.lit(name)) for name, df in charts.items()
    )
    return points.select("chart", "item", "label", "series", "value", "total_orders")
