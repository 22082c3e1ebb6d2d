from datetime import datetime

from salesmart.model import ORDERS, Table
from salesmart.operators import changes
from salesmart.operators.frames import create_literal_df
from salesmart.operators.star import StarSchema
from salesmart.plans.silver import overwrite_records, refresh_silver
from salesmart.sources.layout import RangePartitioning
from tests.support import InMemorySource, make_order, rows_of

NOTES_TABLE = Table("notes", key=("id",))


def test_compare_stored_joins_only_rows_from_rewritten_files(
    spark, warehouse, monkeypatch
):
    def upsert_and_read(*rows):
        warehouse.upsert(
            NOTES_TABLE,
            create_literal_df(spark, rows, "id bigint, text string"),
            RangePartitioning(10, 4),
        )
        return warehouse.read(NOTES_TABLE.name)

    def compare_spy(old_df, new_df, key):
        compared_rows.extend([rows_of(old_df), rows_of(new_df)])
        return original_compare(old_df, new_df, key)

    before_df = upsert_and_read((1, "a"), (2, None), (11, "a"), (12, None))
    after_df = upsert_and_read((11, "b"), (21, "b"))
    compared_rows = []
    original_compare = changes.compare
    monkeypatch.setattr(changes, "compare", compare_spy)
    counts_df = changes.count_changes(
        before_df, after_df, NOTES_TABLE.key, changes.compare_stored
    )
    assert rows_of(counts_df) == [(4, 5, 1, 1, 0, 3)]
    assert compared_rows == [
        [(11, "a"), (12, None)],
        [(11, "b"), (12, None), (21, "b")],
    ]


def test_refresh_skips_previous_load_only_if_unchanged(spark, warehouse, monkeypatch):
    source_counts = []
    original_upsert_newer = warehouse.upsert_newer

    def upsert_newer_spy(table, source_df, *args):
        source_counts.append(source_df.count())
        original_upsert_newer(table, source_df, *args)

    def refresh(*bronze_rows):
        star = refresh_silver(
            warehouse, InMemorySource(spark, bronze_orders=bronze_rows), [ORDERS]
        )
        return source_counts[-1], rows_of(star.orders.select("order_id", "source_seq"))

    monkeypatch.setattr(warehouse, "upsert_newer", upsert_newer_spy)
    new_order = make_order(3, 7, at=datetime(2024, 4, 1))
    assert refresh(make_order(1, 4), make_order(2, 5)) == (2, [(1, 4), (2, 5)])
    assert refresh(make_order(1, 4), make_order(2, 5), new_order) == (
        1,
        [(1, 4), (2, 5), (3, 7)],
    )
    assert refresh(make_order(1, 4), make_order(2, 6), new_order) == (
        3,
        [(1, 4), (2, 6), (3, 7)],
    )
    stale_df = StarSchema.from_bronze(
        InMemorySource(spark, bronze_orders=[make_order(1, 1)])
    ).orders
    overwrite_records(warehouse, ORDERS, stale_df)
    assert refresh(make_order(1, 4), make_order(2, 6), new_order) == (
        3,
        [(1, 4), (2, 6), (3, 7)],
    )
