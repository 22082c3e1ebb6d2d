"""Audits of raw records: pass rates, duplicates, value distributions and schema drift."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import money_sum, percent, round_to_decimal
from salesmart.functions.parsing import json_type
from salesmart.functions.retail import is_unprofitable
from salesmart.model import INGESTED_AT_COLUMN, ENTITIES, VERSION_COLUMN, Entity
from salesmart.operators.cleaning import violates_rule, satisfies_rules
from salesmart.operators.frames import (
    create_literal_df,
    alias_columns,
    combine_aggregates,
)
from salesmart.operators.ranking import over_summary_rows
from salesmart.operators.star import StarSchema
from salesmart.sources.landing import with_json_object

# Pass rates below this percentage are flagged.
ALERT_THRESHOLD_PCT = 90

# Discount rates normally used in promotions.
STANDARD_DISCOUNTS = tuple(map(Decimal, ("0", "0.05", "0.10", "0.15", "0.20")))


def pass_counts(entity: Entity) -> list[Column]:
    """Return aggregates that count all (``bronze_rows``) and valid (``passed_rows``) raw rows."""
    return alias_columns(
        bronze_rows=F.count("*"),
        passed_rows=F.count_if(satisfies_rules(entity.rules.values())),
    )


def pass_rates(star: StarSchema, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Return the raw, valid and silver row counts and the pass rate for each silver table."""
    count_dfs = []
    for entity in entities:
        table_name = F.lit(entity.silver.name).alias("table_name")
        count_dfs.append(
            star.bronze.read(entity.bronze).agg(table_name, *pass_counts(entity))
        )
        count_dfs.append(
            star.silver(entity).agg(table_name, F.count("*").alias("silver_rows"))
        )
    counts = combine_aggregates(*count_dfs, by=["table_name"])
    return counts.withColumn("pass_pct", percent("passed_rows", "bronze_rows"))


def scorecard(star: StarSchema, min_pass_pct: int = ALERT_THRESHOLD_PCT) -> DataFrame:
    """Return the bronze-to-silver pass rate per table and the counts of anomalous mart rows."""

    def count_rows(
        item: str, df: DataFrame, count_column: str = "observed"
    ) -> DataFrame:
        return df.agg(F.lit(item).alias("item"), F.count("*").alias(count_column))

    counts = combine_aggregates(
        *(
            count_rows(entity.name, star.bronze.read(entity.bronze), "bronze_rows")
            for entity in ENTITIES
        ),
        *(count_rows(entity.name, star.silver(entity)) for entity in ENTITIES),
        count_rows(
            "negative_margin_products", star.product_mart.filter(is_unprofitable())
        ),
        count_rows(
            "null_rfm_segments",
            star.customer_mart.filter(F.col("rfm_segment").isNull()),
        ),
        by=["item"],
    )
    raw_count = F.col("bronze_rows")
    observed_count = F.col("observed")
    meets_threshold = (raw_count > 0) & (
        observed_count * 100 >= raw_count * min_pass_pct
    )
    return counts.withColumns(
        {
            "pass_pct": round_to_decimal(
                F.when(raw_count == 0, 0).otherwise(percent(observed_count, raw_count)),
                1,
            ),
            "ok": F.when(raw_count.isNull(), observed_count == 0).otherwise(
                meets_threshold
            ),
        }
    )


def find_duplicate_ids(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Find ids with multiple raw records and count their versions and distinct payloads.

    ``out_of_order`` is true if any record was ingested after the latest version. Records are
    aggregated by version, then by payload, then by id. Each step does a partial aggregation
    before its shuffle, so the work for a heavily skewed id is spread across many tasks.
    """
    version_stats = (
        raw_df.filter(F.col(entity.key).isNotNull())
        .groupBy(*entity.columns, VERSION_COLUMN)
        .agg(
            *alias_columns(
                row_count=F.count("*"), last_arrival=F.max(INGESTED_AT_COLUMN)
            )
        )
        .withColumns(
            {"version_count": F.lit(1), "newest_arrival": F.col("last_arrival")}
        )
    )
    aggregates = alias_columns(
        row_count=F.sum("row_count"),
        version_count=F.sum("version_count"),
        last_arrival=F.max("last_arrival"),
        newest_arrival=F.max_by("newest_arrival", VERSION_COLUMN),
    )
    payload_stats = version_stats.groupBy(*entity.columns).agg(
        *aggregates, F.max(VERSION_COLUMN).alias(VERSION_COLUMN)
    )
    id_stats = payload_stats.groupBy(entity.key).agg(
        *aggregates, F.count("*").alias("content_count")
    )
    return id_stats.filter("row_count > 1").select(
        *alias_columns(table_name=F.lit(entity.bronze), entity_id=F.col(entity.key)),
        "row_count",
        "version_count",
        "content_count",
        (F.col("last_arrival") > F.col("newest_arrival")).alias("out_of_order"),
    )


def check_accepted_values(
    df: DataFrame,
    column: str,
    accepted_values: Sequence[str],
    all_required: bool = False,
) -> DataFrame:
    """Classify each accepted or observed column value as 'present', 'missing' or 'unexpected'.

    Unexpected values are always violations. Missing values are violations only if ``all_required``.
    """
    schema = "value string, row_count bigint"
    accepted_df = create_literal_df(
        df.sparkSession, [(value, 0) for value in accepted_values], schema
    )
    observed_df = df.select(*alias_columns(value=F.col(column), row_count=F.lit(1)))
    is_unexpected = violates_rule(F.col("value").isin(*accepted_values))
    is_missing = F.col("row_count") == 0
    return (
        observed_df.unionByName(accepted_df)
        .groupBy("value")
        .agg(F.sum("row_count").alias("row_count"))
        .select(
            F.lit(column).alias("column_name"),
            "value",
            "row_count",
            F.when(is_unexpected, "unexpected")
            .when(is_missing, "missing")
            .otherwise("present")
            .alias("finding"),
            (is_unexpected | (is_missing & F.lit(all_required))).alias("violation"),
        )
    )


def summarize_discounts(
    items: DataFrame, standard_discounts: Sequence[Decimal] = STANDARD_DISCOUNTS
) -> DataFrame:
    """Aggregate lines, units and revenue per discount (at most 101 values for valid lines)."""
    discount_totals = items.groupBy("discount").agg(
        *alias_columns(
            line_count=F.count("*"),
            units=F.sum("quantity"),
            revenue=money_sum("line_total"),
        )
    )
    return discount_totals.withColumns(
        {
            "line_pct": percent(
                "line_count", over_summary_rows(F.sum("line_count")), 2
            ).cast("decimal(5,2)"),
            "is_standard": F.col("discount").isin(*standard_discounts),
        }
    )


def profile_json_fields(lines: DataFrame, declared: Iterable[str]) -> DataFrame:
    """Profile the top-level fields and types in JSON lines, with the first file containing each."""
    fields_df = with_json_object(lines, "map<string, variant>").select(
        "file_name", F.explode("fields").alias("field_name", "value")
    )
    return (
        fields_df.groupBy(
            "field_name", json_type(F.col("value")).alias("json_type"), "file_name"
        )
        .count()
        .groupBy("field_name", "json_type")
        .agg(
            *alias_columns(
                line_count=F.sum("count"),
                file_count=F.count("*"),
                first_file=F.min("file_name"),
            )
        )
        .withColumn("is_declared", F.col("field_name").isin(*declared))
    )
