"""Queries that profile and compare pipeline runs over a folder of raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesmart.model import CUSTOMER_MART, ORDER_ITEMS
from salesmart.operators.changes import compute_change_feed
from salesmart.session import checkpoint, run_concurrently
from salesmart.sources.folder import PREVIOUS_RUN_DATE, InputFolder, load_star_schema
from salesmart.sources.warehouse import Warehouse

LAST_FEED_DATE = date(2025, 1, 8)
PREVIOUS_RUN_DATES = (date(2024, 7, 1), PREVIOUS_RUN_DATE)


def _build_customer_mart_snapshots(
    spark: SparkSession, data_dir: str, baseline_date: date
) -> list[DataFrame]:
    """Build two customer mart snapshots: one as of ``baseline_date`` and one from current data."""

    def build_snapshot(cutoff_date: date | None) -> DataFrame:
        return load_star_schema(spark, data_dir, cutoff_date).customer_mart

    return run_concurrently(
        spark, [partial(build_snapshot, baseline_date), partial(build_snapshot, None)]
    )


def rfm_change_feed(
    spark: SparkSession, data_dir: str, baseline_date: date = LAST_FEED_DATE
) -> DataFrame:
    """Return the customer mart's row-level changes since ``baseline_date``, for downstream replicas."""
    old_df, new_df = _build_customer_mart_snapshots(spark, data_dir, baseline_date)
    return compute_change_feed(old_df, new_df, CUSTOMER_MART.key)
