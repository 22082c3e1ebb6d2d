"""The revenue, store and product marts, and a generic builder for additional ones.

Foreign keys are not enforced, so each mart drops sales with no match in its own dimensions, and
totals can differ between marts. Descriptive columns are joined after aggregation to avoid
shuffling long strings with the facts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import (
    money_sum,
    percent,
    rounded_mean,
    rounded_ratio,
)
from salesmart.functions.retail import gross_profit
from salesmart.model import MART_ORDER_COUNT_COLUMNS, MART_REVENUE_COLUMNS
from salesmart.operators.calendar import with_calendar_month
from salesmart.operators.frames import alias_columns, union_all
from salesmart.operators.joins import join_dimension, join_label_by_bitset


def _select_sales_columns(lines: DataFrame) -> DataFrame:
    """Prefix the measure columns with ``sold_``, which keeps table names out of the query plan."""
    measure_columns = ("order_id", "quantity", "line_total")
    return lines.withColumnsRenamed({name: f"sold_{name}" for name in measure_columns})


def _sales_measures() -> list[Column]:
    # The FILTER clause makes Spark compute the distinct count separately from the sums. Without it,
    # every order would be shuffled with its own partial sums.
    return alias_columns(
        num_orders=F.expr(
            "count(DISTINCT sold_order_id) FILTER (WHERE sold_order_id IS NOT NULL)"
        ),
        units_sold=F.sum("sold_quantity"),
        gross_revenue=money_sum("sold_line_total"),
    )


def revenue_by_category_month(
    lines: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate orders, units, revenue and average order value by month and product category.

    An order counts once in each category it has lines in. Revenue is net of discounts.
    """
    categorised_lines = join_label_by_bitset(lines, products, "product_id", "category")
    return _aggregate_revenue(
        _select_sales_columns(with_calendar_month(categorised_lines, calendar)),
        _sales_measures(),
    )


def apply_revenue_delta(
    current: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Update revenue mart rows incrementally by subtracting ``removed`` and adding ``added``.

    Both deltas must be revenue marts built from whole orders. Rows left with no orders are dropped.
    """
    negated_measures = {
        name: -F.col(name) for name in ("num_orders", "units_sold", "gross_revenue")
    }
    measures = alias_columns(
        num_orders=F.sum("num_orders"),
        units_sold=F.sum("units_sold"),
        gross_revenue=money_sum("gross_revenue"),
    )
    combined = union_all([current, removed.withColumns(negated_measures), added])
    return _aggregate_revenue(combined, measures).filter(F.col("num_orders") > 0)


def _aggregate_revenue(df: DataFrame, measures: Sequence[Column]) -> DataFrame:
    return (
        df.groupBy("year", "month", "month_name", "category")
        .agg(*measures)
        .withColumn("avg_order_value", rounded_ratio("gross_revenue", "num_orders", 2))
    )


def store_kpis(baskets: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute orders, distinct customers, revenue and average basket value per store with sales."""
    totals = baskets.groupBy("store_id").agg(
        *alias_columns(
            total_orders=F.count("*"),
            unique_customers=F.count_distinct("customer_id"),
            total_revenue=money_sum("order_total"),
        )
    )
    return store_kpis_from_totals(totals, stores)


def store_kpis_from_totals(totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Build the store mart from pre-aggregated orders, distinct customers and revenue per store."""
    return totals.join(stores, "store_id").select(
        "store_id",
        F.col("name").alias("store_name"),
        "city",
        "state",
        "region",
        "total_orders",
        "unique_customers",
        "total_revenue",
        rounded_ratio("total_revenue", "total_orders", 2).alias("avg_basket_size"),
    )


def product_performance(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute orders, units, revenue, profit and unweighted mean discount per product sold."""
    totals = (
        _select_sales_columns(lines)
        .groupBy("product_id")
        .agg(
            *_sales_measures(),
            percent(F.sum("discount"), F.count("*")).alias("avg_discount_pct"),
        )
    )
    return totals.join(products, "product_id").select(
        "product_id",
        F.col("name").alias("product_name"),
        "category",
        "brand",
        F.col("price").alias("list_price"),
        "cost",
        "margin_pct",
        "num_orders",
        "units_sold",
        "gross_revenue",
        gross_profit().alias("gross_profit"),
        "avg_discount_pct",
    )


def build_star_rollup(
    facts: DataFrame,
    dimension: DataFrame,
    *,
    on: str,
    by: Sequence[str],
    count_distinct: str,
    totals: Sequence[str] = (),
    means: Sequence[str] = (),
    where: Column | str = "true",
) -> DataFrame:
    """Build a mart from one filtered fact table and one dimension, grouped by dimension columns.

    The measures are ``num_records``, plus ``total_<column>`` and ``avg_<column>`` to two decimals.
    """
    return (
        join_dimension(
            facts.filter(where), dimension.select(*dict.fromkeys([on, *by])), on
        )
        .groupBy(*by)
        .agg(
            F.count_distinct(count_distinct).alias("num_records"),
            *(money_sum(name).alias(f"total_{name}") for name in totals),
            *(rounded_mean(name, 2).alias(f"avg_{name}") for name in means),
        )
    )


def compute_control_totals(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each mart's row count, revenue and orders, to reconcile a copy with its source."""
    return union_all(
        df.agg(
            *alias_columns(
                table_name=F.lit(name),
                row_count=F.count("*"),
                amount=money_sum(MART_REVENUE_COLUMNS[name]),
                order_count=F.coalesce(F.sum(MART_ORDER_COUNT_COLUMNS[name]), F.lit(0)),
            )
        )
        for name, df in marts.items()
    )
