"""Incrementally updates the monthly revenue mart from streams of orders, order lines and products.

The silver tables serve as the stream's state, so late records and corrections are always accepted.
Each micro-batch is merged into them, and only the affected months are recomputed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.model import CALENDAR_TABLE, REVENUE_MART, Entity
from salesmart.operators.frames import union_all
from salesmart.plans.incremental import INPUTS, refresh_revenue_incrementally
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.runner import run_foreach_batch


@dataclass(frozen=True)
class _MicroBatchSource:
    """Exposes a micro-batch as raw tables. Each record is a struct column named after its table."""

    batch: DataFrame
    calendar: DataFrame

    def read(self, name: str) -> DataFrame:
        if name == CALENDAR_TABLE:
            return self.calendar
        return self.batch.filter(F.col(name).isNotNull()).select(f"{name}.*")


def stream_to_revenue_mart(
    warehouse: Warehouse, streams: Mapping[Entity, DataFrame], calendar: DataFrame
) -> None:
    """Update the silver tables and the revenue mart with new records from the raw streams.

    The first run continues from the existing tables, if any. An interrupted micro-batch is
    completed when it is retried.
    """

    def refresh_mart(batch_df: DataFrame, _batch_id: int) -> None:
        refresh_revenue_incrementally(warehouse, _MicroBatchSource(batch_df, calendar))

    records = union_all(
        streams[entity].select(F.struct("*").alias(entity.bronze)) for entity in INPUTS
    )
    run_foreach_batch(warehouse, records, REVENUE_MART.name, refresh_mart)
