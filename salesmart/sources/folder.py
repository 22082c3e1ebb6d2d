"""Read input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.model import INGESTED_AT_COLUMN, INPUT_SCHEMAS
from salesmart.operators.star import StarSchema

# Default date of the earlier run for queries that compare two runs.
PREVIOUS_RUN_DATE = date(2024, 10, 1)


def _start_of_day(day: date) -> Column:
    return F.lit(day).cast("timestamp_ntz")


@dataclass(frozen=True)
class InputFolder:
    """Reads input tables with their declared schemas, optionally filtered by ingestion time."""

    spark: SparkSession
    path: str
    start: date | None = None
    end: date | None = None

    def read(self, name: str) -> DataFrame:
        """Read a table. Tables without an ingestion timestamp are always read in full."""
        df = self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )
        if self.start and INGESTED_AT_COLUMN in df.columns:
            df = df.filter(F.col(INGESTED_AT_COLUMN) >= _start_of_day(self.start))
        if self.end and INGESTED_AT_COLUMN in df.columns:
            df = df.filter(F.col(INGESTED_AT_COLUMN) < _start_of_day(self.end))
        return df

    def before(self, day: date) -> InputFolder:
        """Return a copy that reads only rows ingested before ``day``."""
        return replace(self, end=day)

    def since(self, day: date) -> InputFolder:
        """Return a copy that reads only rows ingested on or after ``day``."""
        return replace(self, start=day)


def load_star_schema(
    spark: SparkSession, data_dir: str, before: date | None = None
) -> StarSchema:
    """Build the star schema from the raw tables in ``data_dir``, with an optional ingestion cutoff."""
    return StarSchema.from_bronze(InputFolder(spark, data_dir, end=before))
