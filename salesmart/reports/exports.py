"""Reports with metrics formatted as strings for spreadsheet export or display."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from salesmart.functions.formatting import (
    days,
    dollars_and_cents,
    grouped,
    percentage,
    whole_dollars,
)
from salesmart.reports import customers, products, stores


def format_report(
    report: DataFrame,
    passthrough_columns: Sequence[str],
    formatters: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Select ``passthrough_columns`` unchanged, followed by the formatted columns."""
    return report.select(
        *passthrough_columns,
        *(formatter(name).alias(name) for name, formatter in formatters.items()),
    )


def product_export(product_mart: DataFrame) -> DataFrame:
    """Format each product's prices, sales and margins for export."""
    formatters = {
        "list_price": dollars_and_cents,
        "cost": dollars_and_cents,
        "units_sold": grouped,
        "gross_revenue": whole_dollars,
        "gross_profit": whole_dollars,
        "margin_pct_actual": percentage,
        "avg_discount_pct": percentage,
    }
    return format_report(
        products.compute_margins(product_mart),
        products.PRODUCT_ATTRIBUTE_COLUMNS,
        formatters,
    )


def region_export(store_mart: DataFrame) -> DataFrame:
    """Format each region's revenue, basket value, and order and customer counts for export."""
    formatters = {
        "revenue": whole_dollars,
        "avg_basket": dollars_and_cents,
        "order_count": grouped,
        "customer_count": grouped,
    }
    summary = stores.region_summary(store_mart)
    return format_report(summary, ["position", "region", "store_count"], formatters)


def segment_export(customer_mart: DataFrame) -> DataFrame:
    """Format each segment's size, spend and recency for export."""
    formatters = {
        "customer_count": grouped,
        "customer_pct": percentage,
        "avg_spend": dollars_and_cents,
        "avg_recency_days": days,
        "total_spend": whole_dollars,
    }
    summary = customers.segment_summary(customer_mart)
    return format_report(summary, ["position", "rfm_segment", "avg_orders"], formatters)
