"""Reports over persisted warehouse marts, with per-user filters and column masks applied."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from salesmart.model import (
    CUSTOMER_MART,
    MARTS,
    PRODUCT_MART,
    REVENUE_MART,
    STORE_MART,
    Table,
)
from salesmart.operators.frames import matches_selection
from salesmart.plans.governance import read_as
from salesmart.reports import (
    customers,
    dashboard,
    exports,
    panels,
    products,
    revenue,
    stores,
)
from salesmart.sources.warehouse import Warehouse

FILTER_COLUMNS = ("category", "region", "rfm_segment")

# Maps each report name to its function and input marts.
REPORTS: Mapping[str, tuple[Callable[..., DataFrame], Sequence[Table]]] = {
    "kpis": (dashboard.headline_figures, MARTS),
    "charts": (dashboard.chart_points, MARTS),
    "panels": (panels.ranked_panels, MARTS),
    "revenue-series": (revenue.monthly_series, [REVENUE_MART]),
    "revenue-matrix": (revenue.monthly_matrix, [REVENUE_MART]),
    "revenue-growth": (revenue.monthly_growth, [REVENUE_MART]),
    "category-shares": (revenue.category_shares, [REVENUE_MART]),
    "best-category": (revenue.best_category_of_last_month, [REVENUE_MART]),
    "store-leaderboard": (stores.leaderboard, [STORE_MART]),
    "largest-baskets": (stores.largest_baskets, [STORE_MART]),
    "dominant-region": (stores.dominant_region, [STORE_MART]),
    "regions": (stores.region_summary, [STORE_MART]),
    "region-export": (exports.region_export, [STORE_MART]),
    "product-margins": (products.ranked_by_revenue, [PRODUCT_MART]),
    "best-products": (products.best_by_metric, [PRODUCT_MART]),
    "category-profit": (products.category_profit, [PRODUCT_MART]),
    "margin-box-plot": (products.margin_box_plot, [PRODUCT_MART]),
    "loss-makers": (products.loss_makers, [PRODUCT_MART]),
    "product-export": (exports.product_export, [PRODUCT_MART]),
    "segments": (customers.segment_summary, [CUSTOMER_MART]),
    "segment-profiles": (customers.segment_profiles, [CUSTOMER_MART]),
    "segment-export": (exports.segment_export, [CUSTOMER_MART]),
    "best-customers": (customers.best_customers, [CUSTOMER_MART]),
}


def build_report(
    warehouse: Warehouse,
    name: str,
    filters: Mapping[str, Sequence[str]] | None = None,
    user: str | None = None,
) -> DataFrame:
    """Build a report from ``REPORTS``, applying each filter to the marts that have its column."""
    report_fn, tables = REPORTS[name]
    filters = filters or {}
    if unknown_columns := set(filters) - set(FILTER_COLUMNS):
        raise ValueError(
            f"Can't filter on {sorted(unknown_columns)}; choose from {FILTER_COLUMNS}"
        )

    def read_filtered(table: Table) -> DataFrame:
        df = read_as(warehouse, table.name, user)
        for column in set(filters) & set(df.columns):
            df = df.filter(matches_selection(column, filters[column]))
        return df

    return report_fn(*map(read_filtered, tables))
