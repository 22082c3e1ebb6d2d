"""Sales facts at order line and order grain. Only completed orders count as sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import money_sum
from salesmart.operators.frames import alias_columns
from salesmart.operators.joins import join_dimension


def is_completed() -> Column:
    """Match completed orders. Returns and cancellations are excluded, not subtracted."""
    return F.col("status") == "completed"


def is_completed_sale() -> Column:
    """Match the ``order_totals`` rows that are sales: completed orders with at least one line."""
    return is_completed() & F.col("line_count").isNotNull()


def completed_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the lines of completed orders with each order's customer, store and date."""
    order_headers = orders.filter(is_completed()).select(
        "order_id", "customer_id", "store_id", "order_date"
    )
    return join_dimension(items, order_headers, "order_id").select(
        "order_item_id",
        *order_headers.columns,
        "product_id",
        "quantity",
        "unit_price",
        "discount",
        "line_total",
    )


def _order_measures() -> list[Column]:
    return alias_columns(line_count=F.count("*"), order_total=money_sum("line_total"))


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return every order with its ``line_count`` and ``order_total``, both null if it has no lines.

    Lines are aggregated first, so the join is one-to-one regardless of order size.
    Store and customer metrics built on this result need no distinct count of orders.
    """
    return orders.join(
        items.groupBy("order_id").agg(*_order_measures()), "order_id", "left"
    )


def aggregate_baskets(lines: DataFrame) -> DataFrame:
    """Aggregate already joined completed lines into the sales subset of ``order_totals``."""
    return lines.groupBy("order_id", "customer_id", "store_id", "order_date").agg(
        F.lit("completed").alias("status"), *_order_measures()
    )
