"""Incremental batch jobs must reach the same final state no matter where they are interrupted."""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from salesmart.model import (
    CALENDAR_TABLE,
    CUSTOMER_MART,
    ORDER_ITEMS,
    ORDERS,
    REVENUE_MART,
    Table,
)
from salesmart.operators.frames import create_literal_df
from salesmart.operators.star import StarSchema
from salesmart.plans.backfill import backfill
from salesmart.plans.replica import sync_replica
from salesmart.plans.silver import (
    parse_landing_records,
    overwrite_records,
    refresh_silver,
)
from tests.support import (
    InMemorySource,
    assert_same_rows,
    make_order,
    rows_of,
    run_reference_sql,
    stopping,
)

SCORES_TABLE = Table("gold_scores", key=("id",), track_changes=True)


def test_backfill_does_not_double_count_loads_after_failures(awkward, warehouse):
    bronze_df = awkward.read(ORDERS.bronze)
    assert backfill(warehouse, ORDERS, bronze_df, max_loads=1).count() == 1
    with stopping(warehouse, "upsert_newer"):
        backfill(warehouse, ORDERS, bronze_df)
    with stopping(
        warehouse, "sql", when=lambda statement, **_: "ALTER VIEW" in statement
    ):
        backfill(warehouse, ORDERS, bronze_df)
    with stopping(warehouse, "replace", when=lambda table, *_: "ledger" in table.name):
        backfill(warehouse, ORDERS, bronze_df)
    for _ in range(2):
        ledger_df = backfill(warehouse, ORDERS, bronze_df)
        assert_same_rows(
            ledger_df, run_reference_sql(awkward.path, "order_backfill_by_quarter")
        )
    assert_same_rows(
        StarSchema.from_silver(warehouse).orders,
        run_reference_sql(awkward.path, "silver_orders"),
    )


@pytest.fixture
def arriving(spark, awkward):
    return partial(
        InMemorySource, spark, bronze_dates=awkward.read(CALENDAR_TABLE).collect()
    )


def read_mart_rows(warehouse):
    mart_df = warehouse.read(REVENUE_MART.name)
    return rows_of(mart_df.select("month", "category", "num_orders", "units_sold"))


@pytest.fixture
def rebuild(spark, warehouse):
    return lambda *rows: warehouse.replace(
        SCORES_TABLE, create_literal_df(spark, rows, "id int, score int")
    )


def test_sync_writes_only_changed_rows(warehouse, rebuild):
    rebuild((1, None), (2, 5), (3, 5))
    sync_replica(warehouse, SCORES_TABLE)
    rebuild((1, None), (2, None), (4, 5))
    for _ in range(2):
        assert rows_of(sync_replica(warehouse, SCORES_TABLE)) == [
            (1, None, 1),
            (2, None, 2),
            (4, 5, 2),
        ]
    assert warehouse.read("changes_gold_scores").filter(F.col("id") == 1).isEmpty()


def test_replica_catches_up_after_missed_refresh(warehouse, rebuild):
    rebuild((1, 1), (2, 1))
    sync_replica(warehouse, SCORES_TABLE)
    rebuild((1, 2))
    rebuild((1, 2), (3, 1))
    assert rows_of(sync_replica(warehouse, SCORES_TABLE)) == [(1, 2, 2), (3, 1, 2)]


def test_replica_reflects_change_reverted_after_failed_sync(warehouse, rebuild):
    rebuild((1, 1))
    sync_replica(warehouse, SCORES_TABLE)
    rebuild((1, 2))
    with stopping(warehouse, "set_properties"):
        sync_replica(warehouse, SCORES_TABLE)
    rebuild((1, 1))
    assert rows_of(sync_replica(warehouse, SCORES_TABLE).drop("synced_in")) == [(1, 1)]


def test_backfill_processes_new_records_in_already_loaded_quarter(spark, warehouse):
    october = datetime(2024, 10, 5)
    november = datetime(2024, 11, 20)
    orders = [make_order(1, 1, at=october), make_order(2, 2, at=october)]
    backfill(
        warehouse,
        ORDERS,
        InMemorySource(spark, bronze_orders=orders).read(ORDERS.bronze),
    )
    orders += [make_order(2, 3, at=november), make_order(3, 4, at=november)]
    ledger_df = backfill(
        warehouse,
        ORDERS,
        InMemorySource(spark, bronze_orders=orders).read(ORDERS.bronze),
    )
    assert rows_of(ledger_df) == [(date(2024, 10, 1), 4, 4, 3, 1, 0, 3)]
    versions_df = warehouse.read(ORDERS.silver.name).select("order_id", "source_seq")
    assert rows_of(versions_df) == [(1, 1), (2, 3), (3, 4)]


def test_merged_landing_record_is_overwritten_only_by_newer_bronze_record(
    spark, warehouse
):
    def refresh_order_stores(*orders):
        star = refresh_silver(
            warehouse, InMemorySource(spark, bronze_orders=orders), [ORDERS]
        )
        return rows_of(star.orders.select("order_id", "store_id"))

    refresh_order_stores(make_order(1, 5), make_order(2, 6))
    template = '{"order_id": %d, "store_id": 9, "order_date": "2025-02-01", "status": "completed"}'
    source = InMemorySource(
        spark, landing_order_files=[("a", n, template % n) for n in (1, 2, 3)]
    )
    landing_df = parse_landing_records(
        source.read("landing_order_files"), ORDERS, "json"
    )
    overwrite_records(warehouse, ORDERS, landing_df)
    assert refresh_order_stores(make_order(1, 5), make_order(2, 6)) == [
        (1, 9),
        (2, 9),
        (3, 9),
    ]
    assert refresh_order_stores(make_order(1, 5), make_order(2, 7, store=4)) == [
        (1, 9),
        (2, 4),
        (3, 9),
    ]
