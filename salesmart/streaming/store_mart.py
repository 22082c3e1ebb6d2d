"""Maintains an exact store mart from two streams whose records can be corrected at any time.

A stream-stream join can neither retract an older version's contribution nor wait indefinitely for
a match. State is kept in four keyed tables instead, each feeding the next:

    lines -> orders (with line totals) -> customers per store -> stores

Each micro-batch looks up only the affected keys. Their before and after rows, signed -1 and +1,
are the deltas for the next table, so the full history is never rejoined or reaggregated.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import money_sum, coalesce_zero
from salesmart.model import (
    ORDER_ITEMS,
    ORDERS,
    STORE_MART,
    VERSION_COLUMN,
    Entity,
    Table,
)
from salesmart.operators.cleaning import get_latest_per_key, filter_valid_records
from salesmart.operators.facts import is_completed
from salesmart.operators.frames import create_literal_df, alias_columns, union_all
from salesmart.operators.joins import join_null_safe
from salesmart.operators.marts import store_kpis_from_totals
from salesmart.session import run_concurrently
from salesmart.sources.layout import DEFAULT_PARTITIONING, RangePartitioning
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.runner import run_foreach_batch

LINE_STATE = Table("store_mart_lines", key=("order_item_id",))
ORDER_STATE = Table("store_mart_orders", key=("order_id",))
CUSTOMER_STATE = Table("store_mart_customers", key=("customer_id", "store_id"))
STORE_STATE = Table("store_mart_totals", key=("store_id",))
STATE_TABLES = (LINE_STATE, ORDER_STATE, CUSTOMER_STATE, STORE_STATE)

PREPARED_BATCH_PROPERTY = "salesmart.prepared_batch"

# Existing silver tables are loaded as a seed batch that precedes the stream's first batch.
SEED_BATCH_ID = -1


def _pending(table: Table) -> str:
    return f"{table.name}_pending"


def _get_prepared_batch(warehouse: Warehouse) -> str | None:
    marker_table = _pending(STORE_STATE)
    properties = (
        warehouse.describe(marker_table).properties
        if warehouse.exists(marker_table)
        else {}
    )
    return properties.get(PREPARED_BATCH_PROPERTY)


def _latest_value_aggs(*columns: str) -> list[Column]:
    return [
        *(F.max_by(column, VERSION_COLUMN).alias(column) for column in columns),
        F.max(VERSION_COLUMN).alias(VERSION_COLUMN),
    ]


def _sum_aggs(*columns: str) -> list[Column]:
    return [coalesce_zero(F.sum(column)).alias(column) for column in columns]


def _prepare_table(
    warehouse: Warehouse, table: Table, changes: DataFrame, *aggs: Column
) -> DataFrame:
    """Merge changes with the affected rows, then stage and return the signed before and after rows.

    Without ``aggs``, each key's latest row is kept whole, which shuffles its version only once.
    """
    before_dfs = []
    if warehouse.exists(table.name):
        candidates = warehouse.read_near(table, changes)
        changed_keys = changes.select(*table.key).distinct()
        before_dfs.append(
            join_null_safe(
                candidates.drop("batch"), changed_keys, table.key, "left_semi"
            )
        )
    combined_df = union_all([*before_dfs, changes])
    if aggs:
        after_df = combined_df.groupBy(*table.key).agg(*aggs)
    else:
        after_df = get_latest_per_key(combined_df, table.key, [VERSION_COLUMN])
    signed_dfs = [after_df.withColumn("sign", F.lit(1))]
    signed_dfs += [df.withColumn("sign", F.lit(-1)) for df in before_dfs]
    return warehouse.replace(Table(_pending(table)), union_all(signed_dfs))


def _prepare_batch(
    warehouse: Warehouse, new_orders: DataFrame, new_lines: DataFrame
) -> None:
    """Stage a batch's changes for all four state tables without committing them."""
    sign = F.col("sign")
    revenue_sum = money_sum("revenue").alias("revenue")
    signed_revenue = sign * F.col("revenue")

    line_versions = new_lines.select(
        *LINE_STATE.key, "order_id", "revenue", VERSION_COLUMN
    )
    staged_lines = _prepare_table(warehouse, LINE_STATE, line_versions)

    line_deltas = staged_lines.filter(F.col("order_id").isNotNull()).select(
        "order_id", *alias_columns(lines=sign, revenue=signed_revenue)
    )
    staged_orders = _prepare_table(
        warehouse,
        ORDER_STATE,
        union_all([line_deltas, new_orders]),
        *_latest_value_aggs("customer_id", "store_id", "completed"),
        *_sum_aggs("lines"),
        revenue_sum,
    )

    order_deltas = staged_orders.filter(
        "completed AND lines > 0 AND store_id IS NOT NULL"
    ).select(
        "customer_id", "store_id", *alias_columns(orders=sign, revenue=signed_revenue)
    )
    staged_customers = _prepare_table(
        warehouse, CUSTOMER_STATE, order_deltas, *_sum_aggs("orders"), revenue_sum
    )

    is_buyer = F.expr("customer_id IS NOT NULL AND orders > 0").cast("int")
    customer_deltas = staged_customers.select(
        "store_id",
        *alias_columns(
            orders=sign * F.col("orders"),
            customers=sign * is_buyer,
            revenue=signed_revenue,
        ),
    )
    _prepare_table(
        warehouse,
        STORE_STATE,
        customer_deltas,
        *_sum_aggs("orders", "customers"),
        revenue_sum,
    )


def _commit_table(
    warehouse: Warehouse, table: Table, batch: int, slicing: RangePartitioning | None
) -> None:
    after_df = warehouse.read(_pending(table)).filter("sign = 1").drop("sign")
    versioned_df = after_df.withColumn("batch", F.lit(batch).cast("bigint"))
    warehouse.upsert_newer(table, versioned_df, ["batch"], slicing)


def apply_batch(
    warehouse: Warehouse,
    records: DataFrame,
    batch: int,
    stores: DataFrame,
    slicing: RangePartitioning = DEFAULT_PARTITIONING,
) -> None:
    """Apply one batch from ``union_orders_and_lines`` to the state tables and rebuild the mart.

    All changes are staged before any state table is modified. A batch retried after an interruption
    recommits the staged rows, which is idempotent, so nothing is double-counted.
    """
    if _get_prepared_batch(warehouse) != str(batch):
        is_line = F.col("order_item_id").isNotNull()
        _prepare_batch(
            warehouse,
            new_orders=records.filter(~is_line).drop("order_item_id", "revenue"),
            new_lines=records.filter(is_line),
        )
        warehouse.set_properties(
            _pending(STORE_STATE), {PREPARED_BATCH_PROPERTY: str(batch)}
        )

    commit_tasks = [
        partial(
            _commit_table,
            warehouse,
            table,
            batch,
            None if table == STORE_STATE else slicing,
        )
        for table in STATE_TABLES
    ]
    run_concurrently(warehouse.spark, commit_tasks)
    totals = warehouse.read(STORE_STATE.name).selectExpr(
        "store_id",
        "orders AS total_orders",
        "customers AS unique_customers",
        "revenue AS total_revenue",
    )
    warehouse.replace(
        STORE_MART, store_kpis_from_totals(totals.filter("total_orders > 0"), stores)
    )


def union_orders_and_lines(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Union the required columns of valid orders and lines, so a micro-batch can contain both."""
    orders = filter_valid_records(raw_orders, ORDERS).select(
        "order_id",
        "customer_id",
        "store_id",
        is_completed().alias("completed"),
        VERSION_COLUMN,
    )
    lines = filter_valid_records(raw_items, ORDER_ITEMS).select(
        "order_item_id",
        "order_id",
        F.col("line_total").alias("revenue"),
        VERSION_COLUMN,
    )
    return union_all([orders, lines])


def _seed_from_silver(
    warehouse: Warehouse, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Seed the state, before the first batch, with orders and lines that batch jobs have loaded."""
    entities = (ORDERS, ORDER_ITEMS)
    loaded_entities = {
        entity for entity in entities if warehouse.exists(entity.silver.name)
    }
    if not loaded_entities or _get_prepared_batch(warehouse) not in (
        None,
        str(SEED_BATCH_ID),
    ):
        return

    def read_silver_or_empty(entity: Entity) -> DataFrame:
        if entity in loaded_entities:
            return warehouse.read(entity.silver.name)
        return create_literal_df(warehouse.spark, [], entity.bronze_schema)

    process_batch(
        union_orders_and_lines(*map(read_silver_or_empty, entities)), SEED_BATCH_ID
    )
    warehouse.set_properties(_pending(STORE_STATE), {PREPARED_BATCH_PROPERTY: "none"})


def stream_to_store_mart(
    warehouse: Warehouse,
    raw_orders: DataFrame,
    raw_items: DataFrame,
    stores: DataFrame,
    slicing: RangePartitioning = DEFAULT_PARTITIONING,
) -> None:
    """Update the store mart with new records from the raw order and order line streams.

    The first run is seeded from the existing silver tables, so the streams only need to contain
    records that arrived since. Records present in both silver and a stream are counted once.
    """
    process_batch = partial(apply_batch, warehouse, stores=stores, slicing=slicing)
    _seed_from_silver(warehouse, process_batch)
    run_foreach_batch(
        warehouse,
        union_orders_and_lines(raw_orders, raw_items),
        STORE_MART.name,
        process_batch,
    )
