"""Resumable backfill of an entity's raw history into silver, one ingestion quarter at a time."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from salesmart.model import INGESTED_AT_COLUMN, VERSION_COLUMN, Entity, Table
from salesmart.operators.cleaning import (
    get_latest_per_key,
    filter_valid_records,
    with_audit_columns,
)
from salesmart.operators.frames import create_literal_df
from salesmart.quality.records import pass_counts
from salesmart.session import COMPRESSION, create_scratch_dir
from salesmart.sources.layout import DEFAULT_PARTITIONING
from salesmart.sources.warehouse import Warehouse

QUARTER_COLUMN = "load_quarter"
LEDGER_SCHEMA = (
    f"{QUARTER_COLUMN} date, bronze_rows bigint, passed_rows bigint, "
    "inserted bigint, updated bigint, stale bigint, table_rows bigint"
)
PENDING_LOAD_PROPERTY = "salesmart.load_under_way"


def _count_merge_actions(
    warehouse: Warehouse, entity: Entity, batch: DataFrame
) -> list[int]:
    """Count the batch's inserts (new key), updates (newer version) and stale rows (older one)."""
    if not warehouse.exists(entity.silver.name):
        return [batch.count(), 0, 0]
    stored_versions = warehouse.read_near(entity.silver, batch).select(
        entity.key, F.col(VERSION_COLUMN).alias("stored")
    )
    stored_version = F.col("stored")
    incoming_version = F.col(VERSION_COLUMN)
    conditions = (
        stored_version.isNull(),
        stored_version < incoming_version,
        stored_version > incoming_version,
    )
    return list(
        batch.join(stored_versions, entity.key, "left")
        .agg(*map(F.count_if, conditions))
        .first()
    )


def _merge_load(
    warehouse: Warehouse, entity: Entity, ledger: Table, counts: Row, batch: DataFrame
) -> list[int]:
    """Upsert one quarter's batch and return its inserted, updated and stale counts.

    These counts can only be computed before the merge. They are first saved as a ledger table
    property, so that a load resumed after an interruption reports its original counts.
    """
    pending_load = json.loads(
        warehouse.describe(ledger.name).properties.get(PENDING_LOAD_PROPERTY, "{}")
    )
    if pending_load.get("load") != (load_id := list(map(str, counts))):
        pending_load = {
            "load": load_id,
            "effect": _count_merge_actions(warehouse, entity, batch),
        }
        warehouse.set_properties(
            ledger.name, {PENDING_LOAD_PROPERTY: json.dumps(pending_load)}
        )
    warehouse.upsert_newer(
        entity.silver, with_audit_columns(batch), [VERSION_COLUMN], DEFAULT_PARTITIONING
    )
    return pending_load["effect"]


def _ingestion_quarter() -> Column:
    return F.trunc(F.col(INGESTED_AT_COLUMN).cast("date"), "quarter").alias(
        QUARTER_COLUMN
    )


def _build_quarterly_loads(
    raw_df: DataFrame, entity: Entity, quarters: Sequence[date]
) -> list[DataFrame]:
    """Stage each quarter's latest valid record per key, using a single scan of the history."""
    valid_df = filter_valid_records(raw_df, entity, _ingestion_quarter()).filter(
        F.col(QUARTER_COLUMN).isin(quarters)
    )
    latest_df = get_latest_per_key(
        valid_df, [entity.key, QUARTER_COLUMN], [VERSION_COLUMN]
    )
    staging_dir = create_scratch_dir(raw_df.sparkSession, "loads")
    latest_df.write.parquet(
        staging_dir, mode="append", partitionBy=QUARTER_COLUMN, compression=COMPRESSION
    )
    staged_df = raw_df.sparkSession.read.schema(latest_df.schema).parquet(staging_dir)
    return [
        staged_df.filter(F.col(QUARTER_COLUMN) == quarter).drop(QUARTER_COLUMN)
        for quarter in quarters
    ]


def backfill(
    warehouse: Warehouse,
    entity: Entity,
    raw_df: DataFrame,
    max_loads: int | None = None,
) -> DataFrame:
    """Merge new quarters and those whose row counts changed, oldest first, and return the ledger.

    Reprocessing a quarter adds its inserts and updates to those in its previous ledger entry.
    ``max_loads`` caps the quarters per run to fit a maintenance window; the next run resumes there.
    """
    ledger = Table(f"backfill_ledger_{entity.name}", key=(QUARTER_COLUMN,))
    if not warehouse.exists(ledger.name):
        warehouse.replace(ledger, create_literal_df(warehouse.spark, [], LEDGER_SCHEMA))

    # Safe to collect: both have only one row per calendar quarter.
    ledger_entries = {
        entry[QUARTER_COLUMN]: tuple(entry)
        for entry in warehouse.read(ledger.name).collect()
    }
    quarterly_counts = sorted(
        raw_df.groupBy(_ingestion_quarter()).agg(*pass_counts(entity)).collect()
    )

    pending_counts = [
        row
        for row in quarterly_counts
        if ledger_entries.get(row[QUARTER_COLUMN], ())[:3] != row
    ][:max_loads]
    batches = _build_quarterly_loads(
        raw_df, entity, [counts[QUARTER_COLUMN] for counts in pending_counts]
    )
    for counts, batch in zip(pending_counts, batches, strict=True):
        inserted, updated, stale = _merge_load(warehouse, entity, ledger, counts, batch)
        if previous_entry := ledger_entries.get(counts[QUARTER_COLUMN]):
            inserted = inserted + previous_entry[3]
            updated = updated + previous_entry[4]
        table_rows = warehouse.read(entity.silver.name).count()
        ledger_entries[counts[QUARTER_COLUMN]] = (
            *counts,
            inserted,
            updated,
            stale,
            table_rows,
        )
        ledger_df = create_literal_df(
            warehouse.spark, ledger_entries.values(), LEDGER_SCHEMA
        )
        warehouse.replace(ledger, ledger_df.coalesce(1))
        warehouse.discard_superseded()
    return warehouse.read(ledger.name)
