"""Shared intermediate results, computed from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.model import INGESTED_AT_COLUMN, ORDERS, VERSION_COLUMN
from salesmart.operators.calendar import find_missing_dates
from salesmart.operators.cleaning import deduplicate_and_validate
from salesmart.operators.rfm import compute_approximate_scores
from salesmart.sources.folder import InputFolder, load_star_schema


def completed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of completed orders with each order's customer, store and date."""
    return load_star_schema(spark, data_dir).lines


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's last order date, recency, order count and spend."""
    return load_star_schema(spark, data_dir).customer_summary


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's RFM scores and segment, using approximate quintile boundaries."""
    return compute_approximate_scores(
        load_star_schema(spark, data_dir).customer_summary
    )


def clean_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders to the latest record with an order date, then drop invalid statuses."""
    return deduplicate_and_validate(
        InputFolder(spark, data_dir).read(ORDERS.bronze).drop(INGESTED_AT_COLUMN),
        key=["order_id"],
        required=["order_id", "order_date"],
        version=[VERSION_COLUMN],
        rules=[ORDERS.rules["status"]],
    )


def calendar_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing calendar rows needed to cover the full date range of the orders."""
    star = load_star_schema(spark, data_dir)
    return find_missing_dates(star.orders, star.calendar)
