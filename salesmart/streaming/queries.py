"""Streaming queries that replay a folder of archived tables into a scratch namespace.

The archived data is delivered in batches. After each batch the job restarts and runs until it has
processed all available input, as it would on a schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.functions.arithmetic import coalesce_zero
from salesmart.model import ORDER_ITEMS, ORDERS
from salesmart.operators.frames import alias_columns
from salesmart.operators.star import StarSchema
from salesmart.session import create_scratch_dir
from salesmart.sources.folder import InputFolder, load_star_schema
from salesmart.sources.landing import OTHER_FIELDS_COLUMN
from salesmart.sources.replay import (
    write_text_files,
    write_parquet_files,
    split_by_file_name,
    split_into_batches,
)
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.ingest import (
    ingest_evolving_files,
    ingest_files,
    stream_to_silver,
)
from salesmart.streaming.pass_rates import monitor_pass_rates, pass_rate_table
from salesmart.streaming.replica import StreamingReplica
from salesmart.streaming.revenue_mart import stream_to_revenue_mart
from salesmart.streaming.runner import read_parquet_stream
from salesmart.streaming.store_mart import stream_to_store_mart


def bronze_ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed JSON order files to a bronze table exactly once, and return the table."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = create_scratch_dir(spark, "inbox")
    lines = InputFolder(spark, data_dir).read(model.LANDING_ORDERS_TABLE)
    for batch_df in split_into_batches(lines, position=F.hash("file_name")):
        write_text_files(batch_df, landing_dir)
        ingest_files(warehouse, ORDERS, landing_dir, "json", in_parts=True)
    return warehouse.read(ORDERS.landed)


def ingest_evolving_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON order files with schema drift, and explode each line's undeclared fields."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = create_scratch_dir(spark, "inbox")
    for batch_df in split_by_file_name(
        InputFolder(spark, data_dir).read(model.LANDING_ORDERS_TABLE)
    ):
        write_text_files(batch_df, landing_dir)
        bronze_df = ingest_evolving_files(warehouse, ORDERS, landing_dir, in_parts=True)
    exploded_fields = F.explode_outer(OTHER_FIELDS_COLUMN).alias(
        "field_name", "field_value"
    )
    return bronze_df.select(
        *ORDERS.columns, "file_name", "corrupt_line", exploded_fields
    )


def stream_ingest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming order lines to bronze exactly once, and return daily control totals."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = create_scratch_dir(spark, "inbox")
    for batch_df in split_into_batches(
        InputFolder(spark, data_dir).read(ORDER_ITEMS.bronze)
    ):
        write_parquet_files(batch_df, landing_dir)
        ingest_files(warehouse, ORDER_ITEMS, landing_dir, "parquet")
    return (
        warehouse.read(ORDER_ITEMS.bronze)
        .groupBy(F.col(model.INGESTED_AT_COLUMN).cast("date").alias("ingest_date"))
        .agg(
            *alias_columns(
                row_count=F.count("*"),
                record_count=F.count_distinct(model.VERSION_COLUMN),
                null_id_rows=F.count_if(F.col(ORDER_ITEMS.key).isNull()),
                units=coalesce_zero(F.sum("quantity")),
            )
        )
    )


def stream_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of raw orders into silver, and return the silver orders."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = create_scratch_dir(spark, "inbox")
    for batch_df in split_into_batches(
        InputFolder(spark, data_dir).read(ORDERS.bronze)
    ):
        write_parquet_files(batch_df, landing_dir)
        stream_to_silver(
            warehouse,
            ORDERS,
            read_parquet_stream(spark, landing_dir, ORDERS.bronze_schema),
        )
    return StarSchema.from_silver(warehouse).orders


def stream_store_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the store mart from streams of orders and order lines, and return the mart."""
    warehouse = Warehouse.scratch(spark)
    star = load_star_schema(spark, data_dir)
    orders_dir = create_scratch_dir(spark, "inbox")
    items_dir = create_scratch_dir(spark, "inbox")
    batches = (
        split_into_batches(star.bronze.read(entity.bronze))
        for entity in (ORDERS, ORDER_ITEMS)
    )
    for orders, items in zip(*batches, strict=True):
        write_parquet_files(orders, orders_dir)
        write_parquet_files(items, items_dir)
        stream_to_store_mart(
            warehouse,
            read_parquet_stream(spark, orders_dir, ORDERS.bronze_schema),
            read_parquet_stream(spark, items_dir, ORDER_ITEMS.bronze_schema),
            star.stores,
        )
    return warehouse.read(model.STORE_MART.name)


def stream_customer_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the customer change feed to a replica of silver customers, and return the replica."""
    star = load_star_schema(spark, data_dir)
    landing_dir = create_scratch_dir(spark, "inbox")
    replica = StreamingReplica(Warehouse.scratch(spark), model.CUSTOMERS)
    replica.start_from(star.customers)
    for batch_df in split_into_batches(
        star.bronze.read(model.CUSTOMER_FEED_TABLE), F.col("commit_version")
    ):
        write_parquet_files(batch_df, landing_dir)
        replica.follow(
            read_parquet_stream(
                spark, landing_dir, model.INPUT_SCHEMAS[model.CUSTOMER_FEED_TABLE]
            )
        )
    return replica.read()


def stream_pass_rate_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily pass rate of incoming order lines, by rule, with an alert below 90%."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = create_scratch_dir(spark, "inbox")
    for batch_df in split_into_batches(
        InputFolder(spark, data_dir).read(ORDER_ITEMS.bronze)
    ):
        write_parquet_files(batch_df, landing_dir)
        items_stream = read_parquet_stream(
            spark, landing_dir, ORDER_ITEMS.bronze_schema
        )
        monitor_pass_rates(warehouse, ORDER_ITEMS, items_stream)
    return warehouse.read(pass_rate_table(ORDER_ITEMS).name)
