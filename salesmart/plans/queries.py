"""Batch jobs that each run on a folder of raw tables in an isolated scratch namespace.

Jobs that need existing state first build it from the records ingested before ``cutoff_date``.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.functions.arithmetic import MONEY_TYPE, money_sum
from salesmart.model import Entity, Table
from salesmart.operators.changes import count_changes, compare_stored
from salesmart.operators.facts import is_completed
from salesmart.operators.frames import alias_columns, union_all
from salesmart.operators.joins import join_dimension
from salesmart.operators.marts import build_star_rollup
from salesmart.operators.star import StarSchema
from salesmart.plans.backfill import backfill
from salesmart.plans.maintenance import maintain
from salesmart.plans.replica import sync_replica
from salesmart.plans.silver import (
    parse_landing_records,
    overwrite_with_actions,
    overwrite_records,
    refresh_silver,
)
from salesmart.quality.records import pass_rates
from salesmart.session import checkpoint, run_concurrently, create_scratch_dir
from salesmart.sources.folder import PREVIOUS_RUN_DATE, InputFolder, load_star_schema
from salesmart.sources.landing import read_lines
from salesmart.sources.replay import write_text_files
from salesmart.sources.serving import ServingDatabase
from salesmart.sources.warehouse import Warehouse

BRAND_MART = Table("gold_revenue_by_brand", ("brand",), ("brand",), track_changes=True)


def _materialize_silver(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    star = refresh_silver(
        Warehouse.scratch(spark), InputFolder(spark, data_dir), [entity]
    )
    return star.silver(entity)


def _materialize_mart(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return Warehouse.scratch(spark).replace(
        table, load_star_schema(spark, data_dir).mart(table)
    )


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, deduplicate and write all five entities, and return their pass rates."""
    return pass_rates(
        refresh_silver(Warehouse.scratch(spark), InputFolder(spark, data_dir))
    )


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest valid record for each customer."""
    return _materialize_silver(spark, data_dir, model.CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest valid record for each product, with its list margin."""
    return _materialize_silver(spark, data_dir, model.PRODUCTS)


def silver_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest valid record for each store."""
    return _materialize_silver(spark, data_dir, model.STORES)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest valid record for each order."""
    return _materialize_silver(spark, data_dir, model.ORDERS)


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest valid record for each order line, with its line total."""
    return _materialize_silver(spark, data_dir, model.ORDER_ITEMS)


def upsert_order_items(
    spark: SparkSession, data_dir: str, cutoff_date: date = PREVIOUS_RUN_DATE
) -> DataFrame:
    """Upsert two batches of order lines and return each row's merge action from the second."""
    warehouse = Warehouse.scratch(spark)
    folder = InputFolder(spark, data_dir)
    first_batch, second_batch = map(
        StarSchema.from_bronze, (folder.before(cutoff_date), folder.since(cutoff_date))
    )
    overwrite_records(warehouse, model.ORDER_ITEMS, first_batch.items)
    return overwrite_with_actions(warehouse, model.ORDER_ITEMS, second_batch.items)


def merge_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landing files into silver orders and return each row with its merge action."""
    warehouse = Warehouse.scratch(spark)
    folder = InputFolder(spark, data_dir)
    refresh_silver(warehouse, folder, [model.ORDERS])
    landing_df = parse_landing_records(
        folder.read(model.LANDING_ORDERS_TABLE), model.ORDERS, "json"
    )
    return overwrite_with_actions(warehouse, model.ORDERS, landing_df, "landing").drop(
        model.VERSION_COLUMN
    )


def order_backfill_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the order history into silver in two runs and return the load log."""
    warehouse = Warehouse.scratch(spark)
    raw_df = InputFolder(spark, data_dir).read(model.ORDERS.bronze)
    backfill(warehouse, model.ORDERS, raw_df, max_loads=4)
    return backfill(warehouse, model.ORDERS, raw_df)


def write_clustered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders clustered by date and customer, and return order and file counts per date."""
    orders = load_star_schema(spark, data_dir).orders
    clustered_df = Warehouse.scratch(spark).replace(model.ORDERS.silver, orders)
    return (
        clustered_df.withColumn("file", F.input_file_name())
        .groupBy("order_date")
        .agg(
            *alias_columns(
                order_count=F.count("*"),
                completed_count=F.count_if(is_completed()),
                customer_count=F.count_distinct("customer_id"),
                file_count=F.count_distinct("file"),
            )
        )
    )


def gold_revenue_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return orders, units, revenue and average order value per category and month."""
    return _materialize_mart(spark, data_dir, model.REVENUE_MART)


def gold_store_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return orders, distinct customers, revenue and basket value per store."""
    return _materialize_mart(spark, data_dir, model.STORE_MART)


def gold_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return orders, units, revenue, profit and average discount per product."""
    return _materialize_mart(spark, data_dir, model.PRODUCT_MART)


def gold_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each customer's exact RFM quintile scores and segment."""
    return _materialize_mart(spark, data_dir, model.CUSTOMER_MART)


def star_rollup_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an additional mart of orders, revenue and average unit price per brand."""
    star = load_star_schema(spark, data_dir)
    rollup = build_star_rollup(
        join_dimension(
            star.joinable_items, star.orders.select("order_id", "status"), "order_id"
        ),
        star.products,
        where=is_completed(),
        on="product_id",
        by=BRAND_MART.key,
        count_distinct="order_id",
        totals=["line_total"],
        means=["unit_price"],
    )
    return Warehouse.scratch(spark).replace(BRAND_MART, rollup)


def product_replica_sync(
    spark: SparkSession, data_dir: str, cutoff_date: date = PREVIOUS_RUN_DATE
) -> DataFrame:
    """Initialize a replica from an earlier product mart, then sync it from the change feed."""
    warehouse = Warehouse.scratch(spark)
    mart = model.PRODUCT_MART
    warehouse.replace(mart, load_star_schema(spark, data_dir, cutoff_date).product_mart)
    sync_replica(warehouse, mart)
    warehouse.replace(mart, load_star_schema(spark, data_dir).product_mart)
    return sync_replica(warehouse, mart)
