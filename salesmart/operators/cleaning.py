"""Validate and deduplicate raw records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.model import VERSION_COLUMN, Entity

AUDIT_COLUMNS = ("_load_ts", "_source")


def satisfies_rules(rules: Iterable[str]) -> Column:
    """Combine SQL predicates with AND. The result can be null, which filters treat as false."""
    return F.expr(" AND ".join(f"({rule})" for rule in rules) or "true")


def violates_rule(rule: Column | str) -> Column:
    """Check whether a row violates the rule. Null counts as a violation, so this never returns null."""
    return ~F.coalesce(F.expr(rule) if isinstance(rule, str) else rule, F.lit(False))


def broken_rules(rules: Mapping[str, str]) -> Column:
    """Return the comma-separated names of the rules that a row violates."""
    return F.concat_ws(
        ",", *(F.when(violates_rule(rule), name) for name, rule in rules.items())
    )


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by the ``version`` columns. Nulls rank lowest.

    Spark also applies the rank limit before the shuffle, so each task emits one row per key
    regardless of how many versions or duplicates it has.
    """
    window_spec = Window.partitionBy(*key).orderBy(*map(F.desc, version))
    return (
        df.withColumn("_age", F.row_number().over(window_spec))
        .filter("_age = 1")
        .drop("_age")
    )


def filter_valid_records(
    raw_df: DataFrame, entity: Entity, *extra_cols: Column
) -> DataFrame:
    """Return all valid records, without deduplication, and add the entity's derived columns."""
    derived_cols = (
        build_column().alias(name) for name, build_column in entity.derived.items()
    )
    valid_df = raw_df.filter(satisfies_rules(entity.rules.values()))
    return valid_df.select(*entity.columns, *derived_cols, VERSION_COLUMN, *extra_cols)


def get_current_records(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest valid record per key, ignoring any newer invalid records."""
    return get_latest_per_key(
        filter_valid_records(raw_df, entity), [entity.key], [VERSION_COLUMN]
    )


def get_rejected_records(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return distinct invalid records with all raw columns, ``broken_rules`` and a ``copies`` count."""
    return (
        raw_df.filter(violates_rule(satisfies_rules(entity.rules.values())))
        .groupBy(*raw_df.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("broken_rules", broken_rules(entity.rules))
    )


def deduplicate_and_validate(
    raw_df: DataFrame,
    key: Sequence[str],
    required: Sequence[str],
    version: Sequence[str],
    rules: Iterable[str],
) -> DataFrame:
    """Drop rows with nulls in required columns, keep the latest row per key, then apply the rules.

    This is stricter than ``get_current_records``: if a key's latest row violates a rule, the key
    is dropped instead of falling back to an older row.
    """
    non_null_df = raw_df.filter(
        satisfies_rules(f"`{name}` IS NOT NULL" for name in required)
    )
    return get_latest_per_key(non_null_df, key, version).filter(satisfies_rules(rules))


def with_audit_columns(
    df: DataFrame, source: str = "bronze", load_time: datetime | None = None
) -> DataFrame:
    """Add the ``_load_ts`` and ``_source`` audit columns. ``_load_ts`` defaults to the query time."""
    load_ts = F.current_timestamp() if load_time is None else F.lit(load_time)
    return df.withColumns(
        dict(zip(AUDIT_COLUMNS, (load_ts, F.lit(source)), strict=True))
    )
