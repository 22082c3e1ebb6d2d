"""Streams must produce the same tables regardless of arrival order, batch size or restarts."""

import os
import time
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart import model
from salesmart.model import CUSTOMERS, ORDER_ITEMS, ORDERS, REVENUE_MART, STORE_MART
from salesmart.operators.frames import union_all
from salesmart.operators.star import StarSchema
from salesmart.plans.silver import refresh_silver
from salesmart.sources.folder import PREVIOUS_RUN_DATE
from salesmart.sources.layout import RangePartitioning
from salesmart.sources.replay import write_parquet_files, split_into_batches
from salesmart.streaming import store_mart
from salesmart.streaming.ingest import (
    ingest_evolving_files,
    ingest_files,
    stream_to_silver,
)
from salesmart.streaming.pass_rates import monitor_pass_rates
from salesmart.streaming.replica import StreamingReplica
from salesmart.streaming.runner import read_parquet_stream
from tests.support import (
    InMemorySource,
    assert_same_rows,
    line,
    make_order,
    rows_of,
    run_reference_sql,
    stopping,
    store,
)

SMALL_SLICES = RangePartitioning(width=16, count=3)


@pytest.fixture
def shuffled(spark, awkward, tmp_path):
    """Return a function that streams a table in three micro-batches, ignoring arrival order."""

    def create_stream(name):
        df = awkward.read(name)
        input_dir = str(tmp_path / name)
        df.repartition(3).write.parquet(input_dir)
        return read_parquet_stream(
            spark, input_dir, model.INPUT_SCHEMAS[name], batch_bytes=1
        )

    return create_stream


def switches_slices(statement, **_):
    return statement.startswith("ALTER VIEW")


def test_batches_contain_each_row_exactly_once(awkward):
    bronze_df = awkward.read(ORDERS.bronze)
    for position in (None, F.col("customer_id"), F.lit(7)):
        assert_same_rows(
            union_all(split_into_batches(bronze_df, position, count=4)), bronze_df
        )


def test_each_file_is_ingested_once(warehouse, tmp_path):
    def ingest():
        ingested_df = ingest_files(warehouse, ORDERS, str(tmp_path), "json")
        return rows_of(ingested_df.select("order_id", "file_name", "corrupt_line"))

    (tmp_path / "b.json").write_text('{"order_id": 1}\n\n{"order_id": 1}\n')
    assert ingest() == ingest() == [(1, "b.json", None)] * 2
    # This JSON record is intentionally truncated.
    (tmp_path / "a.json").write_text('{"order_id": 2')
    assert ingest() == [*[(1, "b.json", None)] * 2, (None, "a.json", '{"order_id": 2')]


def test_files_from_uncommitted_batch_are_ignored(awkward, warehouse, tmp_path):
    bronze_df = awkward.read(ORDERS.bronze)
    write_parquet_files(bronze_df, str(tmp_path))
    ingest_files(warehouse, ORDERS, str(tmp_path), "parquet")
    write_parquet_files(bronze_df, warehouse.describe(ORDERS.bronze).location)
    assert_same_rows(
        ingest_files(warehouse, ORDERS, str(tmp_path), "parquet"), bronze_df
    )


def test_silver_stream_recovers_from_failure_before_commit(
    awkward, warehouse, shuffled
):
    bronze_stream = shuffled(ORDERS.bronze)
    with stopping(warehouse, "sql", when=switches_slices, after=1):
        stream_to_silver(warehouse, ORDERS, bronze_stream, SMALL_SLICES)
    stream_to_silver(warehouse, ORDERS, bronze_stream, SMALL_SLICES)
    warehouse.discard_superseded(timedelta(0))
    assert_same_rows(
        StarSchema.from_silver(warehouse).orders,
        run_reference_sql(awkward.path, "silver_orders"),
    )


def test_replica_handles_out_of_order_changes(awkward, warehouse, shuffled):
    replica = StreamingReplica(warehouse, CUSTOMERS, SMALL_SLICES)
    customers_df = StarSchema.from_bronze(awkward).customers
    cdc_stream = shuffled(model.CUSTOMER_FEED_TABLE)
    replica.start_from(customers_df)
    with stopping(warehouse, "sql", when=switches_slices, after=1):
        replica.follow(cdc_stream)
    replica.start_from(customers_df)
    replica.follow(cdc_stream)
    assert_same_rows(
        replica.read(), run_reference_sql(awkward.path, "stream_customer_replica")
    )


def test_pass_rates_count_replayed_batch_once(awkward, warehouse, shuffled):
    bronze_stream = shuffled(ORDER_ITEMS.bronze)
    with stopping(warehouse, "discard_superseded", after=1):
        monitor_pass_rates(warehouse, ORDER_ITEMS, bronze_stream)
    monitor_pass_rates(warehouse, ORDER_ITEMS, bronze_stream)
    rates_df = warehouse.read("pass_rates_order_items")
    assert_same_rows(
        rates_df, run_reference_sql(awkward.path, "stream_pass_rate_monitor")
    )


def test_store_mart_recovers_from_failure_in_every_phase(awkward, warehouse, shuffled):
    streams = shuffled(ORDERS.bronze), shuffled(ORDER_ITEMS.bronze)
    stores_df = StarSchema.from_bronze(awkward).stores

    def run_stream():
        store_mart.stream_to_store_mart(warehouse, *streams, stores_df, SMALL_SLICES)

    with stopping(
        warehouse, "replace", lambda table, *_: "customers" in table.name, after=1
    ):
        run_stream()
    with stopping(warehouse, "sql", when=switches_slices, after=1):
        run_stream()
    with stopping(warehouse, "discard_superseded"):
        run_stream()
    run_stream()
    assert_same_rows(
        warehouse.read(STORE_MART.name),
        run_reference_sql(awkward.path, STORE_MART.name),
    )


def test_store_mart_is_correct_after_every_batch(spark, warehouse):
    stores_df = StarSchema.from_bronze(
        InMemorySource(spark, bronze_stores=[store(1, 1), store(2, 2)])
    ).stores
    batches = [
        ([], [line(1, 1)], []),
        ([make_order(1, 2)], [], [(1, 1, 1, Decimal(10))]),
        (
            [make_order(1, 4, store=2, customer=None)],
            [line(1, 3, quantity=3)],
            [(2, 1, 0, Decimal(30))],
        ),
        (
            [make_order(1, 3), make_order(1, 5, store=2, status="returned")],
            [line(1, 1)],
            [],
        ),
    ]
    for batch_id, (orders, lines, expected) in enumerate(batches):
        source = InMemorySource(spark, bronze_orders=orders, bronze_order_items=lines)
        bronze_dfs = (source.read(entity.bronze) for entity in (ORDERS, ORDER_ITEMS))
        store_mart.apply_batch(
            warehouse,
            store_mart.union_orders_and_lines(*bronze_dfs),
            batch_id,
            stores_df,
        )
        columns = ("store_id", "total_orders", "unique_customers", "total_revenue")
        assert rows_of(warehouse.read(STORE_MART.name).select(*columns)) == expected


def test_pending_lines_plan_avoids_max_by_aggregation(awkward, warehouse, monkeypatch):
    plans, original_replace = {}, warehouse.replace

    def replace_spy(table, df):
        plans[table.name] = df._jdf.queryExecution().optimizedPlan().toString()
        return original_replace(table, df)

    monkeypatch.setattr(warehouse, "replace", replace_spy)
    bronze_dfs = (awkward.read(entity.bronze) for entity in (ORDERS, ORDER_ITEMS))
    stores_df = StarSchema.from_bronze(awkward).stores
    store_mart.apply_batch(
        warehouse, store_mart.union_orders_and_lines(*bronze_dfs), 0, stores_df
    )
    assert "max_by" not in plans["store_mart_lines_pending"]
    assert_same_rows(
        warehouse.read(STORE_MART.name),
        run_reference_sql(awkward.path, STORE_MART.name),
    )


def test_file_with_old_modification_time_is_ingested_once(spark, warehouse, tmp_path):
    def write_order_file(order_id, days_old):
        existing_paths = set(tmp_path.iterdir())
        order_df = InMemorySource(
            spark, bronze_orders=[make_order(order_id, order_id)]
        ).read(ORDERS.bronze)
        write_parquet_files(order_df, str(tmp_path))
        for path in set(tmp_path.iterdir()) - existing_paths:
            os.utime(path, (time.time() - days_old * 86_400,) * 2)

    for order_id, days_old in ((1, 0), (2, 30), (3, 0)):
        write_order_file(order_id, days_old)
        ingest_files(warehouse, ORDERS, str(tmp_path), "parquet")
        bronze_stream = read_parquet_stream(spark, str(tmp_path), ORDERS.bronze_schema)
        stream_to_silver(warehouse, ORDERS, bronze_stream)
    for name in (ORDERS.bronze, ORDERS.silver.name):
        assert rows_of(warehouse.read(name).select("order_id")) == [(1,), (2,), (3,)]


def test_new_json_fields_are_preserved_and_tracked_without_reloading(
    warehouse, tmp_path
):
    (tmp_path / "a.json").write_text('{"order_id": 1, "gift": null, "note": "{ a }"}')
    initial_files = set(
        ingest_evolving_files(warehouse, ORDERS, str(tmp_path)).inputFiles()
    )
    (tmp_path / "b.json").write_text(
        '{"order_id": 2, "Note": {"z": [1, null], "a": " "}}'
    )
    ingested_df = ingest_evolving_files(warehouse, ORDERS, str(tmp_path))
    fields_df = ingested_df.selectExpr(
        "order_id", "other_fields['note'] AS a", "other_fields['Note'] AS b"
    )
    assert rows_of(fields_df) == [
        (1, "{ a }", None),
        (2, None, '{"z":[1,null],"a":" "}'),
    ]
    assert rows_of(warehouse.read("seen_fields_orders")) == [
        ("Note", "b.json"),
        ("note", "a.json"),
    ]
    assert initial_files < set(ingested_df.inputFiles())


@pytest.fixture
def later(spark, awkward, tmp_path):
    """Return a function that streams an entity's records ingested since the previous batch run."""

    def create_stream(entity):
        input_dir = str(tmp_path / entity.name)
        write_parquet_files(
            awkward.since(PREVIOUS_RUN_DATE).read(entity.bronze), input_dir
        )
        return read_parquet_stream(spark, input_dir, entity.bronze_schema)

    return create_stream


def test_store_mart_resumes_from_batch_refresh(awkward, warehouse, later):
    refresh_silver(warehouse, awkward.before(PREVIOUS_RUN_DATE), [ORDERS, ORDER_ITEMS])
    inputs = later(ORDERS), later(ORDER_ITEMS), StarSchema.from_bronze(awkward).stores
    with stopping(
        warehouse, "replace", lambda table, *_: "customers" in table.name, after=1
    ):
        store_mart.stream_to_store_mart(warehouse, *inputs)
    store_mart.stream_to_store_mart(warehouse, *inputs)
    assert_same_rows(
        warehouse.read(STORE_MART.name),
        run_reference_sql(awkward.path, STORE_MART.name),
    )
