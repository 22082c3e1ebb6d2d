from datetime import timedelta
from itertools import pairwise
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from salesmart.model import Table
from salesmart.operators.frames import create_literal_df
from salesmart.sources.layout import MIN_SLICES, RangePartitioning
from salesmart.sources.warehouse import Warehouse
from tests.support import get_executed_plan, rows_of, stopping

NOTES_TABLE = Table("notes", key=("id",), cluster_by=("text", "id"), track_changes=True)
VERSIONED_TABLE = Table("versioned", key=("id",))
ZERO_GRACE_PERIOD = timedelta(0)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, f"spark_catalog.shop_{uuid4().hex}", str(tmp_path / "the shop's 100%")
    )


@pytest.fixture
def notes(spark):
    return lambda *rows: create_literal_df(spark, rows, "id bigint, text string")


def test_upsert_creates_updates_and_inserts_but_never_deletes(warehouse, notes):
    assert warehouse.upsert(NOTES_TABLE, notes((1, "a"), (2, "b"))) == 2
    for _ in range(2):
        assert warehouse.upsert(NOTES_TABLE, notes((1, None), (3, "c"))) == 2
    assert warehouse.upsert(NOTES_TABLE, notes()) == 0
    assert rows_of(warehouse.read("notes")) == [(1, None), (2, "b"), (3, "c")]
    assert warehouse.describe("notes").table == NOTES_TABLE


def test_upsert_matches_on_all_key_columns(warehouse, notes):
    composite_key_table = Table("pairs", key=("id", "text"))
    warehouse.upsert(composite_key_table, notes((1, "a"), (1, "b")))
    warehouse.upsert(composite_key_table, notes((1, "b"), (2, "b")))
    assert rows_of(warehouse.read("pairs")) == [(1, "a"), (1, "b"), (2, "b")]


def test_upsert_rejects_null_and_duplicate_keys(warehouse, notes):
    with pytest.raises(ValueError, match="1 rows with a null key and 2 that repeat"):
        warehouse.upsert(NOTES_TABLE, notes((None, "a"), (1, "a"), (1, "b"), (1, "b")))
    assert not warehouse.exists("notes")


def test_failed_write_preserves_existing_rows(spark, warehouse, notes):
    warehouse.replace(Table("plain"), notes((1, "a")))
    failing_df = spark.range(8).withColumn(
        "text", F.expr("if(id = 5, raise_error('disk full'), 'x')")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace(Table("plain"), failing_df)
    assert rows_of(warehouse.read("plain")) == [(1, "a")]


def test_failure_before_commit_preserves_existing_rows(warehouse, notes):
    warehouse.upsert(NOTES_TABLE, notes((1, "a")))
    with stopping(
        warehouse, "sql", when=lambda statement, **_: "SET LOCATION" in statement
    ):
        warehouse.upsert(NOTES_TABLE, notes((1, "b")))
    assert rows_of(warehouse.read("notes")) == [(1, "a")]


def test_reader_keeps_its_snapshot_when_table_is_replaced(warehouse, notes):
    old_df = warehouse.replace(NOTES_TABLE, notes((1, "a")))
    new_df = warehouse.replace(
        NOTES_TABLE, notes((2, "b")).withColumn("extra", F.lit(True))
    )
    assert rows_of(old_df) == [(1, "a")]
    assert rows_of(new_df) == [(2, "b", True)]


def test_upsert_preserves_writes_from_another_session(spark, warehouse, notes):
    warehouse.upsert(NOTES_TABLE, notes((1, "a")))
    other_warehouse = Warehouse(
        spark.newSession(), warehouse.namespace.replace("`", "")
    )
    other_warehouse.upsert(
        NOTES_TABLE,
        create_literal_df(other_warehouse.spark, [(2, "b")], "id bigint, text string"),
    )
    warehouse.upsert(NOTES_TABLE, notes((3, "c")))
    assert rows_of(other_warehouse.read("notes")) == [(1, "a"), (2, "b"), (3, "c")]


def test_tracked_table_returns_change_feed_for_latest_write(warehouse, notes):
    warehouse.replace(NOTES_TABLE, notes((1, "a"), (2, "b")))
    assert rows_of(warehouse.last_changes("notes")) == [
        ("insert", 1, "a"),
        ("insert", 2, "b"),
    ]
    warehouse.replace(NOTES_TABLE, notes((2, None)))
    warehouse.reorganise("notes", files=1)
    warehouse.discard_superseded(ZERO_GRACE_PERIOD)
    assert rows_of(warehouse.last_changes("notes")) == [
        ("delete", 1, "a"),
        ("update_postimage", 2, None),
        ("update_preimage", 2, "b"),
    ]


def test_clustering_writes_disjoint_ranges_and_splits_hot_value(spark, warehouse):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 2 = 0, 'hot', string(id % 97)) AS text"
    )
    stored_df = warehouse.replace(NOTES_TABLE, df, files=6)
    cluster_key = F.struct("text", "id")
    file_stats_df = stored_df.groupBy(F.input_file_name()).agg(
        F.min(cluster_key), F.max(cluster_key), F.count("*")
    )
    ranges = sorted(row[1:] for row in file_stats_df.collect())
    assert len(ranges) == 6 and max(row_count for *_, row_count in ranges) < 750
    assert all(prev[1] < curr[0] for prev, curr in pairwise(ranges))


def test_upsert_rewrites_only_affected_partitions(warehouse, notes):
    partitioning = RangePartitioning(width=10, count=4)
    initial_df = notes(
        (1, "b"), (11, "b"), (21, "b"), (41, "b"), (-15, "b"), (None, "b")
    )
    warehouse.upsert_newer(VERSIONED_TABLE, initial_df, ["text"], partitioning)
    initial_files = set(warehouse.read("versioned").inputFiles())

    warehouse.upsert_newer(
        VERSIONED_TABLE, notes((1, "a"), (2, "a"), (41, "c"), (41, "d")), ["text"]
    )
    warehouse.discard_superseded(ZERO_GRACE_PERIOD)
    merged_df = warehouse.read("versioned")
    assert (
        len(initial_files) == 4
        and len(initial_files & set(merged_df.inputFiles())) == 3
    )
    assert dict(merged_df.collect()) == {
        1: "b",
        2: "a",
        11: "b",
        21: "b",
        41: "d",
        -15: "b",
        None: "b",
    }
    assert rows_of(warehouse.read_near(VERSIONED_TABLE, notes((12, None)))) == [
        (11, "b")
    ]


def test_partition_ranges_are_widened_for_sparse_ids(warehouse, notes):
    sparse_df = notes(*((i * 10**15, "a") for i in range(200)))
    warehouse.upsert_newer(
        VERSIONED_TABLE, sparse_df, ["text"], RangePartitioning(count=16)
    )
    stored_df = warehouse.read("versioned")
    assert (
        rows_of(stored_df) == rows_of(sparse_df)
        and len(stored_df.inputFiles()) == MIN_SLICES
    )


def test_outlier_ids_do_not_collapse_rows_into_one_partition(spark, warehouse):
    df = spark.range(40_000).selectExpr(
        f"if(id = 0, {2**63 - 1}, id) AS id", "'a' AS text"
    )
    warehouse.upsert_newer(VERSIONED_TABLE, df, ["text"], RangePartitioning())
    assert len(warehouse.describe("versioned").slices) >= MIN_SLICES


def test_upsert_without_newer_rows_rewrites_nothing(warehouse, notes):
    warehouse.upsert_newer(
        VERSIONED_TABLE, notes((1, "b"), (11, "b")), ["text"], RangePartitioning(10, 4)
    )
    initial_partitions = warehouse.describe("versioned").slices
    warehouse.upsert_newer(
        VERSIONED_TABLE, notes((1, "b"), (11, "a"), (11, None)), ["text"]
    )
    assert warehouse.describe("versioned").slices == initial_partitions


@pytest.fixture
def written_plans(warehouse, monkeypatch):
    plans, original_write = [], warehouse._write

    def write_spy(name, df):
        plans.append(get_executed_plan(df))
        return original_write(name, df)

    monkeypatch.setattr(warehouse, "_write", write_spy)
    return plans


def test_upsert_uses_single_shuffle(warehouse, notes, written_plans):
    warehouse.upsert_newer(
        VERSIONED_TABLE,
        notes((1, "a"), (1, "b"), (2, "b")),
        ["text"],
        RangePartitioning(10, 4),
    )
    warehouse.upsert_newer(
        VERSIONED_TABLE, notes((1, "a"), (2, "c"), (3, "c")), ["text"]
    )
    warehouse.upsert(VERSIONED_TABLE, notes((3, None)))
    assert rows_of(warehouse.read("versioned")) == [(1, "b"), (2, "c"), (3, None)]
    assert [plan.count("Exchange") for plan in written_plans] == [1, 1, 1]


def test_version_tie_keeps_existing_row_in_rewritten_partition(warehouse, notes):
    for load_id, df in enumerate(
        [notes((1, "b"), (2, None)), notes((1, "b"), (2, None), (3, "a"))]
    ):
        tagged_df = df.withColumn("load", F.lit(load_id))
        warehouse.upsert_newer(
            VERSIONED_TABLE, tagged_df, ["text"], RangePartitioning(10, 4)
        )
    assert rows_of(warehouse.read("versioned")) == [
        (1, "b", 0),
        (2, None, 0),
        (3, "a", 1),
    ]


def test_hot_key_versions_are_partially_deduplicated_before_shuffle(
    spark, warehouse, written_plans
):
    df = spark.range(30_000).selectExpr("if(id < 2, id, 2) AS id", "id AS version")
    warehouse.upsert_newer(VERSIONED_TABLE, df, ["version"], RangePartitioning(10, 4))
    assert rows_of(warehouse.read("versioned")) == [(0, 0), (1, 1), (2, 29_999)]
    assert "Partial" in written_plans[0].rpartition("Exchange")[2]


@pytest.mark.parametrize("statement", ["ADD PARTITION", "VIEW"])
def test_interrupted_upsert_exposes_no_uncommitted_partitions(
    warehouse, notes, statement
):
    def upsert(text):
        df = notes((1, text), (11, text), (21, text))
        warehouse.upsert_newer(VERSIONED_TABLE, df, ["text"], RangePartitioning(10, 4))

    for old, new in ((None, "a"), ("a", "b")):
        with stopping(warehouse, "sql", when=lambda query, **_: statement in query):
            upsert(new)
        snapshot_df = (
            warehouse.read("versioned") if warehouse.exists("versioned") else notes()
        )
        upsert(new)
        assert [text for _, text in rows_of(snapshot_df)] == ([old] * 3 if old else [])
        assert rows_of(warehouse.read("versioned")) == [(1, new), (11, new), (21, new)]


def test_partitioned_table_is_listed_once_and_can_be_replaced(warehouse, notes):
    warehouse.upsert_newer(
        VERSIONED_TABLE, notes((1, "a"), (11, "a")), ["text"], RangePartitioning(10, 4)
    )
    assert warehouse.table_names() == ["versioned"]
    assert rows_of(warehouse.replace(VERSIONED_TABLE, notes((21, "b")))) == [(21, "b")]
    warehouse.discard_superseded(ZERO_GRACE_PERIOD)
    assert rows_of(
        warehouse.replace(VERSIONED_TABLE, notes((2, "c")).drop("text"))
    ) == [(2,)]


def test_deleting_last_row_empties_partition(warehouse, notes):
    warehouse.upsert_newer(
        VERSIONED_TABLE, notes((1, "a"), (11, "a")), ["text"], RangePartitioning(10, 4)
    )
    warehouse.apply_changes(
        VERSIONED_TABLE, notes((1, "a")).withColumn("change_type", F.lit("delete"))
    )
    assert rows_of(warehouse.read("versioned")) == [(11, "a")]


def test_cleanup_deletes_only_dirs_written_by_same_instance(
    spark, warehouse, notes, tmp_path
):
    def count_data_dirs():
        return len(list(tmp_path.glob("*/versioned/*")))

    warehouse.replace(VERSIONED_TABLE, notes((1, "first run")))
    other_warehouse = Warehouse(spark, warehouse.namespace.replace("`", ""))
    for text in "abc":
        other_warehouse.replace(VERSIONED_TABLE, notes((1, text)))
    other_warehouse.discard_superseded()
    assert count_data_dirs() == 4
    other_warehouse.discard_superseded(ZERO_GRACE_PERIOD)
    assert count_data_dirs() == 2
    assert rows_of(other_warehouse.read("versioned")) == [(1, "c")]


def test_retired_folders_are_not_referenced_by_any_snapshot_or_partition(
    spark, warehouse, notes
):
    for df in (notes((1, "a")), notes((1, "b"), (11, "b")), notes((1, "c"))):
        warehouse.replace(NOTES_TABLE, df)
        warehouse.upsert_newer(VERSIONED_TABLE, df, ["text"], RangePartitioning(10, 4))
    for name in ("notes", "versioned"):
        [retired_dir] = warehouse.retired_folders(name)
        assert rows_of(spark.read.parquet(retired_dir).select("id", "text")) == [
            (1, "a")
        ]


def test_replace_rejects_tables_created_by_other_writers(warehouse, notes):
    notes((1, "a")).write.saveAsTable(warehouse.qualified("notes"))
    with pytest.raises(ValueError, match="something else"):
        warehouse.replace(NOTES_TABLE, notes())
    assert rows_of(warehouse.read("notes")) == [(1, "a")]


def test_table_names_filters_by_prefix_and_excludes_views(warehouse, notes):
    for name in ("gold_b", "gold_a", "golden", "silver_a"):
        warehouse.replace(Table(name), notes())
    warehouse.sql(f"CREATE VIEW {warehouse.qualified('gold_view')} AS SELECT 1 AS one")
    assert warehouse.table_names("gold_") == ["gold_a", "gold_b"]
