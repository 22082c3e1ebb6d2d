"""Report queries over a directory of raw tables. Only the viewer dashboard persists data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.model import GROUP_MEMBERS_TABLE, ORDERS
from salesmart.operators.frames import union_all
from salesmart.operators.joins import with_hot_keys
from salesmart.operators.rfm import segments_as_of
from salesmart.reports import (
    customers,
    dashboard,
    exports,
    products,
    revenue,
    sales,
    stores,
)
from salesmart.reports.stored import build_report
from salesmart.sources.folder import InputFolder, load_star_schema
from salesmart.sources.warehouse import Warehouse

SAVED_SELECTIONS = {
    "all": (),
    "durables": ("Electronics", "Home & Garden"),
    "kids": ("Kids' Corner",),
}

VIEWER_FILTERS = {
    "login001": {},
    "login002": {
        "category": SAVED_SELECTIONS["durables"],
        "region": ("Coast", "Lakes"),
        "rfm_segment": ("At Risk",),
    },
}

QUARTER_ENDS = tuple(
    date(year, month, day)
    for year in (2023, 2024)
    for month, day in ((3, 31), (6, 30), (9, 30), (12, 31))
)


def kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue, customer, store and product KPIs as a single row."""
    marts = load_star_schema(spark, data_dir).sharing_sales().all_marts()
    return dashboard.headline_figures(*marts.values())


def chart_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the trend, category, product, segment and store charts."""
    marts = load_star_schema(spark, data_dir).sharing_sales().all_marts()
    return dashboard.chart_points(*marts.values())


def category_slice_kpis(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Sequence[str]] = SAVED_SELECTIONS,
) -> DataFrame:
    """Return the revenue and product KPIs for each category selection."""
    star = load_star_schema(spark, data_dir).sharing_lines()
    return dashboard.kpis_by_selection(star.revenue_mart, star.product_mart, selections)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories and regions that have sales, for use as filter values."""
    star = load_star_schema(spark, data_dir)
    marts_by_column = {"category": star.product_mart, "region": star.store_mart}
    return union_all(
        dashboard.get_filter_options(mart, column)
        for column, mart in marts_by_column.items()
    )


def category_month_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category, with period labels and stacked chart offsets."""
    return revenue.monthly_series(load_star_schema(spark, data_dir).revenue_mart)


def category_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue pivoted by category."""
    return revenue.monthly_matrix(load_star_schema(spark, data_dir).revenue_mart)


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue growth, overall and per category."""
    return revenue.monthly_growth(load_star_schema(spark, data_dir).revenue_mart)


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue and compute their share of the total."""
    return revenue.category_shares(load_star_schema(spark, data_dir).revenue_mart)


def top_category_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category with the highest revenue in the latest month of the data."""
    return revenue.best_category_of_last_month(
        load_star_schema(spark, data_dir).revenue_mart
    )


def store_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stores by revenue, overall and within their region."""
    return stores.leaderboard(load_star_schema(spark, data_dir).store_mart)


def top_stores_by_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 stores by average basket value."""
    return stores.largest_baskets(load_star_schema(spark, data_dir).store_mart)


def dominant_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region with the most stores in the top 15 by revenue."""
    return stores.dominant_region(load_star_schema(spark, data_dir).store_mart)


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate store count, revenue, basket value, orders and customers per region."""
    return stores.region_summary(load_star_schema(spark, data_dir).store_mart)


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per store, per region and overall."""
    star = load_star_schema(spark, data_dir)
    return stores.estimate_distinct_customers(star.baskets, star.stores)


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate basket value quantiles per store, since bulk orders skew the mean."""
    star = load_star_schema(spark, data_dir)
    return stores.basket_quantiles(star.baskets, star.stores)


def product_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sold products ranked by revenue, with their realised margin."""
    return products.ranked_by_revenue(load_star_schema(spark, data_dir).product_mart)


def top_products_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 products by each of revenue, profit, units, margin and discount."""
    return products.best_by_metric(load_star_schema(spark, data_dir).product_mart)


def category_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, profit and units per product category."""
    return products.category_profit(load_star_schema(spark, data_dir).product_mart)


def margin_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of realised product margins per category."""
    return products.margin_box_plot(load_star_schema(spark, data_dir).product_mart)


def loss_making_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with negative gross profit."""
    return products.loss_makers(load_star_schema(spark, data_dir).product_mart)


def formatted_product_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the product report with currency, thousands separators and percentages."""
    return exports.product_export(load_star_schema(spark, data_dir).product_mart)


def formatted_region_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the region summary with currency and thousands separators."""
    return exports.region_export(load_star_schema(spark, data_dir).store_mart)


def formatted_segment_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the segment summary with currency, thousands separators, percentages and days."""
    return exports.segment_export(load_star_schema(spark, data_dir).customer_mart)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, share, spend, orders and recency of each customer segment."""
    return customers.segment_summary(load_star_schema(spark, data_dir).customer_mart)


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's mean spend, orders and recency, normalised to a common scale."""
    return customers.segment_profiles(load_star_schema(spark, data_dir).customer_mart)


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 customers overall and within each segment."""
    return customers.best_customers(load_star_schema(spark, data_dir).customer_mart)


def segment_history(
    spark: SparkSession, data_dir: str, as_of_dates: Sequence[date] = QUARTER_ENDS
) -> DataFrame:
    """Return segment size and spend as of each date (quarter ends by default)."""
    star = load_star_schema(spark, data_dir)
    return customers.segment_sizes_over_time(
        segments_as_of(star.baskets, star.customers, as_of_dates)
    )


def segment_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer segment and product category."""
    star = load_star_schema(spark, data_dir).sharing_lines()
    return sales.category_mix_by_segment(star.lines, star.customer_mart, star.products)


def revenue_rollup_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube revenue and exact distinct order and customer counts by year, region and category."""
    star = load_star_schema(spark, data_dir)
    raw_orders_df = star.bronze.read(ORDERS.bronze)
    lines_df = with_hot_keys(
        star.lines, ["store_id"], "order_item_id", like=raw_orders_df
    )
    return sales.revenue_cube(lines_df, star.products, star.stores)


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top 10 products by revenue, with profit and share of store revenue."""
    star = load_star_schema(spark, data_dir)
    return sales.top_products_by_store(star.lines, star.products, star.stores)


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returns and cancellations, which the marts exclude, per month and channel."""
    return sales.return_rates(load_star_schema(spark, data_dir).order_totals)
