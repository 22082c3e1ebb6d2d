"""Streaming ingestion from landing folders into the bronze and silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.model import Entity, Table
from salesmart.plans.silver import merge_raw
from salesmart.sources.landing import (
    OTHER_FIELDS_COLUMN,
    PARSERS,
    parse_evolving_json_lines,
    read_lines,
)
from salesmart.sources.layout import DEFAULT_PARTITIONING, RangePartitioning
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.runner import (
    append_stream,
    run_foreach_batch,
    create_file_stream_reader,
    read_parquet_stream,
)

FORMATS = (*PARSERS, "parquet")


def ingest_files(
    warehouse: Warehouse,
    entity: Entity,
    folder: str,
    file_format: str,
    in_parts: bool = False,
) -> DataFrame:
    """Append a folder's new 'csv', 'json' or 'parquet' files to bronze, and return the table.

    Parquet files contain raw records and are appended to the entity's bronze table unchanged. Text
    files are parsed into its landing table, which also retains corrupt lines.
    """
    if file_format == "parquet":
        records = read_parquet_stream(warehouse.spark, folder, entity.bronze_schema)
        return append_stream(warehouse, records, entity.bronze)
    lines = read_lines(create_file_stream_reader(warehouse.spark), folder, in_parts)
    return append_stream(
        warehouse, PARSERS[file_format](lines, entity.columns), entity.landed
    )


def seen_fields_table(entity: Entity) -> Table:
    """Return the table that tracks each undeclared JSON field and the last file containing it."""
    return Table(f"seen_fields_{entity.name}", key=("field_name",))


def ingest_evolving_files(
    warehouse: Warehouse, entity: Entity, folder: str, in_parts: bool = False
) -> DataFrame:
    """Append a folder's new JSON files to ``bronze_evolving_<entity>``, keeping undeclared fields.

    An undeclared field is available as ``other_fields['<name>']``, which is null for lines without
    it, so new fields need no schema change or reload. Field names are recorded in
    ``seen_fields_table``.
    """
    spark = warehouse.spark
    table_name = f"bronze_evolving_{entity.name}"
    lines = read_lines(create_file_stream_reader(spark), folder, in_parts)
    bronze_df = append_stream(
        warehouse, parse_evolving_json_lines(lines, entity.columns), table_name
    )

    def upsert_seen_fields(batch_df: DataFrame, _batch_id: int) -> None:
        fields = batch_df.select(
            F.explode(F.map_keys(OTHER_FIELDS_COLUMN)).alias("field_name"), "file_name"
        )
        seen_fields = fields.groupBy("field_name").agg(
            F.max("file_name").alias("last_file")
        )
        warehouse.upsert_newer(seen_fields_table(entity), seen_fields, ["last_file"])

    bronze_stream = (
        create_file_stream_reader(spark)
        .schema(bronze_df.schema)
        .parquet(warehouse.describe(table_name).location)
    )
    other_fields = bronze_stream.select(OTHER_FIELDS_COLUMN, "file_name")
    run_foreach_batch(
        warehouse, other_fields, seen_fields_table(entity).name, upsert_seen_fields
    )
    return bronze_df


def stream_to_silver(
    warehouse: Warehouse,
    entity: Entity,
    raw_stream: DataFrame,
    slicing: RangePartitioning = DEFAULT_PARTITIONING,
) -> None:
    """Validate a stream of raw records and upsert it into the entity's silver table.

    The table stores each id's version, so the stream is stateless and accepts arbitrarily late
    records. Each micro-batch rewrites only the partitions that contain its ids.
    """

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_raw(warehouse, entity, batch_df, slicing)

    run_foreach_batch(warehouse, raw_stream, entity.silver.name, merge_batch)
