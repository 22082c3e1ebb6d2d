"""Reports on customers and their RFM segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import (
    money_sum,
    percent,
    round_to_decimal,
    rounded_mean,
)
from salesmart.operators.frames import alias_columns
from salesmart.operators.ranking import summary_row_number, over_summary_rows, top_n
from salesmart.operators.rfm import SCORE_COLUMNS

ALL_SEGMENTS = "All"


def segment_summary(customer_mart: DataFrame) -> DataFrame:
    """Return the size, share, spend, orders and recency of each segment, ranked by size."""
    segments = customer_mart.groupBy("rfm_segment").agg(
        *alias_columns(
            customer_count=F.count("*"),
            avg_spend=rounded_mean("monetary", 2),
            avg_orders=rounded_mean("frequency", 1),
            avg_recency_days=rounded_mean("recency_days", 0),
            total_spend=round_to_decimal(F.sum("monetary"), 0),
        )
    )
    return segments.select(
        "rfm_segment",
        "customer_count",
        percent("customer_count", over_summary_rows(F.sum("customer_count"))).alias(
            "customer_pct"
        ),
        "avg_spend",
        "avg_orders",
        "avg_recency_days",
        "total_spend",
        summary_row_number(F.desc("customer_count"), "rfm_segment").alias("position"),
    )


def segment_profiles(customer_mart: DataFrame) -> DataFrame:
    """Normalize the ``segment_summary`` averages to a 0-1 scale, where higher is better."""

    def normalize_by_max(column: str) -> Column:
        mean = F.col(column).cast("double")
        return F.try_divide(mean, over_summary_rows(F.max(mean)))

    return segment_summary(customer_mart).select(
        "rfm_segment",
        *alias_columns(
            spend_index=normalize_by_max("avg_spend"),
            orders_index=normalize_by_max("avg_orders"),
            recency_index=1 - normalize_by_max("avg_recency_days"),
        ),
    )


def best_customers(customer_mart: DataFrame, count: int = 200) -> DataFrame:
    """Return the top ``count`` customers by RFM score and then spend, overall and per segment."""
    exploded_df = customer_mart.withColumn(
        "selection", F.explode(F.array(F.lit(ALL_SEGMENTS), F.col("rfm_segment")))
    )
    sort_order = [F.desc("rfm_score"), F.desc("monetary"), "customer_id"]
    return top_n(exploded_df, sort_order, count, within=["selection"]).select(
        "selection",
        "position",
        "customer_id",
        "full_name",
        "email",
        "rfm_segment",
        "rfm_score",
        "recency_days",
        "frequency",
        "monetary",
        *SCORE_COLUMNS,
    )


def segment_sizes_over_time(snapshots: DataFrame) -> DataFrame:
    """Return each segment's size, spend and share per snapshot date from ``segments_as_of``."""
    total_customers = F.sum("customer_count").over(Window.partitionBy("as_of"))
    return (
        snapshots.groupBy("as_of", "rfm_segment")
        .agg(
            *alias_columns(
                customer_count=F.count("*"), total_spend=money_sum("monetary")
            )
        )
        .withColumn("customer_pct", percent("customer_count", total_customers))
    )
