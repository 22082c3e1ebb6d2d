"""Merge raw records into the silver tables, which hold the latest valid record for each id.

Silver rows are never deleted: if an id's newer records are invalid, its last valid one is kept.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.model import (
    CALENDAR_EXTENSION,
    INGESTED_AT_COLUMN,
    ENTITIES,
    VERSION_COLUMN,
    Entity,
)
from salesmart.operators.calendar import find_missing_dates
from salesmart.operators.changes import row_hash
from salesmart.operators.cleaning import (
    violates_rule,
    get_latest_per_key,
    satisfies_rules,
    filter_valid_records,
    with_audit_columns,
)
from salesmart.operators.joins import MAX_HOT_KEYS, find_hot_keys
from salesmart.operators.star import StarSchema, TableSource
from salesmart.session import checkpoint, run_concurrently
from salesmart.sources.landing import PARSERS
from salesmart.sources.layout import (
    DEFAULT_PARTITIONING,
    HOT_KEYS_PROPERTY,
    RangePartitioning,
)
from salesmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Silver table property that stores the last load's fingerprint and the resulting table revision.
LAST_LOAD_PROPERTY = "salesmart.last_load"


def _compute_fingerprint(raw: DataFrame) -> list[str | None]:
    """Return the max ingestion time, row count and hash sum of rows with an ingestion time."""
    if INGESTED_AT_COLUMN not in raw.columns:
        return []
    aggregates = F.max(INGESTED_AT_COLUMN), F.count("*"), F.sum(row_hash(raw.columns))
    timestamped_df = raw.filter(F.col(INGESTED_AT_COLUMN).isNotNull())
    return list(
        timestamped_df.agg(
            *(aggregate.cast("string") for aggregate in aggregates)
        ).first()
    )


def _get_unmerged_records(
    warehouse: Warehouse, table_name: str, raw: DataFrame
) -> DataFrame:
    """Filter out records up to the last load's high-water mark if their fingerprint is unchanged.

    Returns all raw records if any earlier record was added, modified or removed, or if the table
    has been written to since that load.
    """
    if not warehouse.exists(table_name) or INGESTED_AT_COLUMN not in raw.columns:
        return raw
    last_load = json.loads(
        warehouse.describe(table_name).properties.get(LAST_LOAD_PROPERTY, "{}")
    )
    if not last_load.get("records") or last_load["revision"] != warehouse.revision(
        [table_name]
    ):
        return raw
    within_last_load = F.col(INGESTED_AT_COLUMN) <= F.lit(last_load["records"][0]).cast(
        raw.schema[INGESTED_AT_COLUMN].dataType
    )
    fingerprint_matches = (
        _compute_fingerprint(raw.filter(within_last_load)) == last_load["records"]
    )
    return raw.filter(violates_rule(within_last_load)) if fingerprint_matches else raw


def merge_raw(
    warehouse: Warehouse,
    entity: Entity,
    raw: DataFrame,
    slicing: RangePartitioning = DEFAULT_PARTITIONING,
) -> None:
    """Validate and upsert raw records, replacing an existing row only with a newer version.

    The load's hot keys are added to the table properties so readers don't need to scan for skew.
    If the raw table has only been appended to since the last load, it is still read in full, but
    only the new records are shuffled.
    """
    table = entity.silver
    valid_df = with_audit_columns(
        filter_valid_records(_get_unmerged_records(warehouse, table.name, raw), entity)
    )
    jobs = [
        partial(warehouse.upsert_newer, table, valid_df, [VERSION_COLUMN], slicing),
        partial(_compute_fingerprint, raw),
        partial(find_hot_keys, raw, entity.links) if entity.links else dict,
    ]
    _, fingerprint, detected_hot_keys = run_concurrently(warehouse.spark, jobs)
    load_metadata = {
        "records": fingerprint,
        "revision": warehouse.revision([table.name]),
    }
    properties = {LAST_LOAD_PROPERTY: json.dumps(load_metadata)}
    if detected_hot_keys:
        existing_hot_keys = json.loads(
            warehouse.describe(table.name).properties.get(HOT_KEYS_PROPERTY, "{}")
        )
        hot_keys = {
            key: list(dict.fromkeys([*values, *existing_hot_keys.get(key, [])]))[
                :MAX_HOT_KEYS
            ]
            for key, values in detected_hot_keys.items()
        }
        properties[HOT_KEYS_PROPERTY] = json.dumps(hot_keys)
    warehouse.set_properties(table.name, properties)


def refresh_silver(
    warehouse: Warehouse,
    bronze: TableSource,
    entities: Sequence[Entity] = ENTITIES,
    slicing: RangePartitioning = DEFAULT_PARTITIONING,
) -> StarSchema:
    """Merge the entities' bronze tables into silver and return a star schema over the result.

    ``slicing`` sets the range partitioning only for tables that don't exist yet.
    """
    merge_jobs = [
        partial(merge_raw, warehouse, entity, bronze.read(entity.bronze), slicing)
        for entity in entities
    ]
    run_concurrently(warehouse.spark, merge_jobs)
    return StarSchema.from_silver(warehouse, bronze)


def extend_calendar(warehouse: Warehouse, star: StarSchema) -> int:
    """Upsert dates in the order date range that the calendar is missing, and return their count.

    They are stored separately from the raw calendar, so reloading it doesn't remove them.
    """
    return warehouse.upsert(
        CALENDAR_EXTENSION, checkpoint(find_missing_dates(star.orders, star.calendar))
    )


def overwrite_records(
    warehouse: Warehouse, entity: Entity, updates_df: DataFrame, origin: str = "bronze"
) -> DataFrame:
    """Upsert one record per id, overwriting any existing row regardless of version.

    A record with a null version inherits the version of the row it replaces, so only a newer one
    can supersede it. Returns each record's id and its ``action``, 'updated' or 'inserted'.
    """
    table = entity.silver
    existing_df = updates_df.limit(0)
    if warehouse.exists(table.name):
        existing_df = warehouse.read_near(table, updates_df)
    existing_versions = existing_df.select(
        entity.key, F.struct(VERSION_COLUMN).alias("replaced")
    )
    merge_columns = {
        VERSION_COLUMN: F.coalesce(VERSION_COLUMN, f"replaced.{VERSION_COLUMN}"),
        "action": F.when(F.col("replaced").isNull(), "inserted").otherwise("updated"),
    }
    staged_df = checkpoint(
        updates_df.join(existing_versions, entity.key, "left").withColumns(
            merge_columns
        )
    )
    source_df = with_audit_columns(staged_df.select(*entity.silver_columns), origin)
    merged_count = warehouse.upsert(table, source_df, DEFAULT_PARTITIONING)
    log.info("Merged %d source rows into %s", merged_count, table.name)
    return staged_df.select(entity.key, "action")


def overwrite_with_actions(
    warehouse: Warehouse, entity: Entity, updates_df: DataFrame, origin: str = "bronze"
) -> DataFrame:
    """Overwrite records and return the full table with each row's merge action.

    ``action`` is 'updated' or 'inserted' for ids in ``updates_df``, and 'kept' for all others.
    """
    actions_df = overwrite_records(warehouse, entity, updates_df, origin)
    merged_df = StarSchema.from_silver(warehouse).silver(entity)
    return merged_df.join(actions_df, entity.key, "left").fillna({"action": "kept"})


def parse_landing_records(
    lines: DataFrame, entity: Entity, file_format: str
) -> DataFrame:
    """Parse numbered landing file lines into the latest valid record per id, in the silver schema.

    Landing files have no version column, so records are ordered by file name and line number.
    """
    valid_df = PARSERS[file_format](lines, entity.columns).filter(
        satisfies_rules(entity.rules.values())
    )
    latest_df = get_latest_per_key(valid_df, [entity.key], ["file_name", "line_no"])
    return filter_valid_records(
        latest_df.withColumn(VERSION_COLUMN, F.lit(None).cast("bigint")), entity
    )
