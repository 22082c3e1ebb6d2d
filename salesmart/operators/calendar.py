"""The calendar dimension.

It has one row per day regardless of sales volume, so even 10,000 years is small enough to broadcast.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import calendar_parts


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build one calendar row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets_df = spark.range((end_date - start_date).days + 1)
    return offsets_df.select(
        *calendar_parts(F.date_add(F.lit(start_date), F.col("id").cast("int")))
    )


def find_missing_dates(orders_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return calendar rows for dates in the order date range that are missing from the calendar."""
    date_range_df = orders_df.agg(
        F.sequence(F.min("order_date"), F.max("order_date")).alias("days")
    )
    dates_df = date_range_df.select(F.explode("days").alias("date"))
    return dates_df.join(calendar_df, "date", "left_anti").select(
        *calendar_parts(F.col("date"))
    )


def with_calendar_flag(facts_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Add an ``in_calendar`` flag indicating whether ``order_date`` exists in the calendar."""
    dates_df = calendar_df.select(
        F.col("date").alias("order_date"), F.lit(True).alias("in_calendar")
    )
    return facts_df.join(F.broadcast(dates_df.distinct()), "order_date", "left").select(
        *facts_df.columns, F.col("in_calendar").isNotNull().alias("in_calendar")
    )


def with_calendar_month(facts_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Add the year, month and month name of ``order_date``, dropping rows outside the calendar.

    If the calendar has several names for the same month, the first in sort order is used.
    """
    month_name = F.min("month_name").over(Window.partitionBy("year", "month"))
    dates_df = calendar_df.select(
        F.col("date").alias("order_date"),
        "year",
        "month",
        month_name.alias("month_name"),
    )
    return facts_df.join(F.broadcast(dates_df.distinct()), "order_date")
