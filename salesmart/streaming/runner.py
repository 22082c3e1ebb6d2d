"""Runs streams with the ``availableNow`` trigger. Each run resumes from the last checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from salesmart.sources.warehouse import Warehouse

# A backlog is processed in micro-batches of about this size, each committed separately.
BATCH_BYTES = 64 * 2**30

# Spark skips new files this much older than the newest. Set high to pick up moved or restored files.
MAX_FILE_AGE = "365000d"


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Create a file stream reader that limits micro-batch size and accepts files of any age."""
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a streaming DataFrame."""
    return create_file_stream_reader(spark, batch_bytes).schema(schema).parquet(folder)


def _checkpointed_writer(
    warehouse: Warehouse, stream: DataFrame, checkpoint_name: str
) -> DataStreamWriter:
    """Create a writer that checkpoints alongside its output tables, as neither is valid alone."""
    checkpoint_dir = f"{warehouse.location}/_progress/{checkpoint_name}"
    return stream.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    )


def append_stream(
    warehouse: Warehouse, stream: DataFrame, table_name: str
) -> DataFrame:
    """Append the rows of unprocessed files to a table exactly once, and return the table."""
    target = warehouse.qualified(table_name)
    path = f"{warehouse.location}/{table_name}/appended"
    if warehouse.exists(table_name) and warehouse.describe(table_name).location != path:
        # The file sink's metadata log would become the table's file listing and hide existing rows.
        raise ValueError(
            f"{table_name} was loaded by another job, so a stream can't append to it"
        )
    writer = _checkpointed_writer(warehouse, stream, table_name)
    writer.toTable(target, format="parquet", path=path).awaitTermination()
    warehouse.spark.catalog.refreshTable(target)
    return warehouse.read(table_name)


def run_foreach_batch(
    warehouse: Warehouse,
    stream: DataFrame,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each new micro-batch and its batch id.

    An interrupted batch is retried with the same id, so ``process_batch`` must be idempotent.
    """

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        warehouse.discard_superseded()

    writer = _checkpointed_writer(warehouse, stream, checkpoint_name).outputMode(
        "update"
    )
    writer.foreachBatch(process_and_clean_up).start().awaitTermination()
