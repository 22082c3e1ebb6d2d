"""Synthetic data modeled on a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.folder import load_star_schema
from salesmart.sources.synthetic import generate_order_lines


def synthetic_order_lines(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Generate synthetic lines for every real order, priced from the real product catalog.

    This gives a test environment production volume and seasonality without exposing actual
    customer purchases.
    """
    star = load_star_schema(spark, data_dir)
    return generate_order_lines(star.orders, star.products, seed)
