"""Queries that train and apply the models on a folder of raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.learning.clusters import refine_segments
from salesmart.learning.demand import backtest, aggregate_monthly_units
from salesmart.learning.lapse import build_churn_dataset, fit_churn_model
from salesmart.session import checkpoint
from salesmart.sources.folder import load_star_schema

TRAINING_CUTOFF = date(2024, 7, 1)
PREDICTION_CUTOFF = date(2024, 10, 1)


def rfm_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's rule-based RFM segment and k-means cluster."""
    return refine_segments(load_star_schema(spark, data_dir).customer_mart)


def lapse_risk_model(
    spark: SparkSession,
    data_dir: str,
    training_cutoff: date = TRAINING_CUTOFF,
    prediction_cutoff: date = PREDICTION_CUTOFF,
) -> DataFrame:
    """Return each customer's churn probability after ``prediction_cutoff`` and the actual label.

    The model is trained on churn after ``training_cutoff``. Sales on or after
    ``prediction_cutoff`` are excluded from training to prevent leakage.
    """
    baskets = load_star_schema(spark, data_dir).baskets
    baskets = checkpoint(baskets.select("customer_id", "order_date", "order_total"))
    training_baskets = baskets.filter(baskets.order_date < prediction_cutoff)
    probability = fit_churn_model(
        build_churn_dataset(training_baskets, training_cutoff)
    )
    scored_df = build_churn_dataset(baskets, prediction_cutoff).withColumn(
        "lapse_probability", probability
    )
    return scored_df.drop("tenure_days")


def product_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = PREDICTION_CUTOFF
) -> DataFrame:
    """Return each product's forecast and actual sales for the three months from ``cutoff``."""
    star = load_star_schema(spark, data_dir)
    return backtest(
        checkpoint(aggregate_monthly_units(star.lines, star.products, cutoff)), cutoff
    )
