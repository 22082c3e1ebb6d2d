"""Tests for the physical plan properties required to run at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators import joins
from salesmart.operators.star import StarSchema
from salesmart.plans.silver import refresh_silver
from salesmart.reports import products, sales
from salesmart.sources.folder import PREVIOUS_RUN_DATE, InputFolder, load_star_schema
from salesmart.sources.synthetic import SyntheticSource
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_order,
    product,
    rows_of,
    run_reference_sql,
)


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory):
    """Write a skewed dataset where one product on one order accounts for a third of all lines."""
    input_dir = tmp_path_factory.mktemp("lopsided")
    source = SyntheticSource(spark, stores=200)
    is_hot = F.col("order_item_id") % 3 == 0
    column_overrides = {
        "bronze_orders": {"status": F.lit("completed")},
        "bronze_order_items": {
            key: F.when(is_hot, 1).otherwise(F.col(key))
            for key in ("order_id", "product_id")
        },
    }
    for name in model.BRONZE_TABLES:
        df = source.read(name).withColumns(column_overrides.get(name, {}))
        df.write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir)


@pytest.fixture
def as_if_large(configure):
    """Lower Spark's size thresholds so that it treats the test data as a large table."""
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


@pytest.mark.usefixtures("as_if_large")
def test_salting_balances_order_and_product_joins_without_aqe(
    spark, configure, lopsided
):
    configure({"spark.sql.adaptive.enabled": "false"})
    star = load_star_schema(spark, lopsided)
    assert max_partition_fraction(star.lines) < 0.1
    shared_lines_df = star.sharing_lines().lines
    assert (
        max_partition_fraction(
            joins.join_dimension(shared_lines_df, star.products, "product_id")
        )
        < 0.15
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_salts_matched_unmatched_and_null_hot_keys(spark, configure, how):
    configure({"spark.sql.adaptive.enabled": "false"})
    key_expr = f"CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN -1 WHEN 2 THEN {2**63 - 1} ELSE id END AS key"
    fact_df = spark.range(40_000).selectExpr("id", key_expr)
    dim_df = spark.range(-1, 9_000).selectExpr("id AS key", "-id AS value")
    joined_df = joins.join_dimension(
        joins.with_hot_keys(fact_df, ["key"], "id"), dim_df, "key", how
    )
    assert max_partition_fraction(joined_df) < 0.12
    assert_same_rows(
        joined_df, fact_df.join(dim_df, "key", how).select(*joined_df.columns)
    )


@pytest.mark.usefixtures("as_if_large")
def test_null_keys_are_salted_without_other_hot_keys(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    fact_df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, NULL, id) AS key")
    annotated_df = joins.with_hot_keys(fact_df, ["key"], "id")
    flagged_df = joins.with_match_flag(
        annotated_df, spark.range(100).toDF("key"), "key", "known"
    )
    assert max_partition_fraction(flagged_df) < 0.12
    assert dict(flagged_df.groupBy("known").count().collect()) == {
        True: 50,
        False: 29_950,
    }


@pytest.mark.usefixtures("as_if_large")
def test_bitset_prefilter_keeps_matching_keys_and_shuffles_only_bitset(spark):
    keys = [-(2**63), -1, 0, 63, 64, 2**63 - 1]
    keys_df = spark.createDataFrame([(key,) for key in [*keys, 64, None]], "id bigint")
    filtered_df = joins.prefilter_by_bitset(
        spark.range(1, 63).union(keys_df), keys_df, "id"
    )
    assert rows_of(filtered_df) == [(key,) for key in sorted([*keys, 64])]
    assert get_executed_plan(filtered_df).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("fits", [True, False])
def test_label_join_is_exact_and_broadcasts_only_within_size_limit(
    spark, configure, monkeypatch, fits
):
    configure({joins.BROADCAST_SETTING: "1"})
    if not fits:
        monkeypatch.setattr(joins, "MAX_PACKED_BYTES", 100)
    labels = {
        -(2**63): "a",
        -1: None,
        0: "a",
        1: None,
        63: "a",
        64: "",
        2**63 - 1: "b",
        None: "c",
    }
    dim_df = spark.createDataFrame(list(labels.items()), "id bigint, label string")
    fact_df = spark.range(-130, 130).union(dim_df.select("id"))
    labelled_df = joins.join_label_by_bitset(fact_df, dim_df, "id", "label")
    assert ("BroadcastHashJoin" in get_executed_plan(labelled_df)) == fits
    assert_same_rows(labelled_df, fact_df.join(dim_df, "id"))


def test_category_lookup_does_not_shuffle_lines(awkward, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    mart_df = StarSchema.from_bronze(awkward).revenue_mart
    assert re.findall(
        r"SortMergeJoin \[(?:greatest\()?(\w+)#", get_executed_plan(mart_df)
    ) == ["order_id"]
    assert_same_rows(mart_df, run_reference_sql(awkward.path, model.REVENUE_MART.name))


def test_versions_are_partially_deduplicated_before_shuffle(awkward):
    plan = get_executed_plan(StarSchema.from_bronze(awkward).items)
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)


def test_top_n_limit_is_applied_before_shuffle(awkward):
    plan = get_executed_plan(
        products.best_by_metric(StarSchema.from_bronze(awkward).product_mart)
    )
    assert re.search(
        r"hashpartitioning\(metric.*\n.*WindowGroupLimit .* 25, Partial", plan
    )


def test_customer_scoring_avoids_unpartitioned_window(awkward):
    plan = get_executed_plan(StarSchema.from_bronze(awkward).customer_mart)
    assert set(re.findall(r"windowspecdefinition\((\w+)#\d+L, source_seq", plan)) == {
        "customer_id"
    }
    assert plan.count("windowspecdefinition") == 1


def test_filters_are_pushed_down_and_unused_columns_are_pruned(awkward, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        StarSchema.from_bronze(awkward.before(PREVIOUS_RUN_DATE)).store_mart
    )
    [scan] = [line for line in plan.splitlines() if "bronze_order_items" in line]
    assert "GreaterThan(quantity,0)" in scan and "LessThan(ingested_at," in scan
    assert "product_id" not in scan and "channel" not in plan
    assert "Python" not in plan


def test_persisted_silver_provides_hot_keys_without_sampling(
    spark, warehouse, monkeypatch, lopsided
):
    fact_entities = [model.ORDERS, model.ORDER_ITEMS]
    star = refresh_silver(warehouse, InputFolder(spark, lopsided), fact_entities)
    monkeypatch.delattr(joins, "find_hot_keys")
    assert len(warehouse.describe(model.ORDER_ITEMS.silver.name).slices) > 1
    assert star.sharing_lines().lines.schema["product_id"].metadata[
        joins.HOT_KEYS_METADATA_KEY
    ] == [1]


def test_each_mart_reads_only_required_columns_from_shared_sales(awkward, configure):
    def get_scanned_columns(mart_df, dataset_name):
        scans = re.findall(
            rf"/{dataset_name}-.*ReadSchema: struct<(.*)>", get_executed_plan(mart_df)
        )
        return set(re.findall(r"(\w+):", "".join(scans)))

    configure({"spark.sql.maxMetadataStringLength": "1000"})
    star = StarSchema.from_bronze(awkward).sharing_sales()
    sales_cols = {"order_id", "quantity", "line_total"}
    assert get_scanned_columns(star.product_mart, "lines") == sales_cols | {
        "product_id",
        "discount",
    }
    assert get_scanned_columns(star.revenue_mart, "lines") == sales_cols | {
        "product_id",
        "order_date",
    }
    assert get_scanned_columns(star.store_mart, "baskets") == {
        "store_id",
        "customer_id",
        "order_total",
    }


def test_shared_sales_keep_line_ids_only_for_salting_hot_products(
    spark, awkward, lopsided
):
    def get_optional_columns(star):
        return {"order_item_id", "unit_price"} & set(star.sharing_sales().lines.columns)

    assert get_optional_columns(StarSchema.from_bronze(awkward)) == set()
    assert get_optional_columns(load_star_schema(spark, lopsided)) == {"order_item_id"}
