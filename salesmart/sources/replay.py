"""Replays archived rows as files to rebuild the output of file-based jobs."""

from __future__ import annotations

from itertools import pairwise
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.model import INGESTED_AT_COLUMN
from salesmart.operators.cleaning import violates_rule
from salesmart.operators.ranking import with_row_number
from salesmart.session import COMPRESSION
from salesmart.sources.landing import BYTE_ORDER_MARK, FILE_NAMES, GUARD

NUM_REPLAY_BATCHES = 3


def split_into_batches(
    df: DataFrame, position: Column | None = None, count: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split rows into ``count`` batches of similar size, with every row in exactly one batch.

    Batches are ordered by a numeric ``position``, which defaults to the ingestion timestamp.
    """
    if position is None:
        position = F.col(INGESTED_AT_COLUMN).cast("timestamp")
    sort_key = F.coalesce(position.cast("double"), F.lit(0.0))
    probabilities = [i / count for i in range(1, count)]
    quantiles = df.select(sort_key.alias("place")).approxQuantile(
        "place", probabilities, 0.01
    )
    bounds = [-inf, *(quantiles or [0.0] * len(probabilities)), inf]
    return [
        df.filter((sort_key > low) & (sort_key <= high))
        for low, high in pairwise(bounds)
    ]


def split_by_file_name(lines_df: DataFrame) -> list[DataFrame]:
    """Split lines into two batches: the first half of the files by name, and the rest."""
    file_names_df = lines_df.select("file_name").distinct()
    first_half_df = with_row_number(file_names_df, ["file_name"]).filter(
        F.col("position") <= file_names_df.count() / 2
    )
    in_second_half = F.col("file_name") > F.lit(
        first_half_df.agg(F.max("file_name")).first()[0]
    )
    return [
        lines_df.filter(violates_rule(in_second_half)),
        lines_df.filter(in_second_half),
    ]


def write_parquet_files(df: DataFrame, folder: str) -> None:
    """Append rows to a folder as Parquet files."""
    df.write.parquet(folder, mode="append", compression=COMPRESSION)


def write_text_files(lines_df: DataFrame, folder: str) -> None:
    """Append archived lines to a folder as text files, laid out for ``read_lines(in_parts=True)``."""
    line = F.col("line_text")
    file_key = F.concat_ws("", F.lit("f"), F.sha2("file_name", 256)).alias("file_key")
    # Write the file name lookup first, so readers never see a partition that is missing from it.
    file_names_df = (
        lines_df.select("file_name").distinct().select(file_key, "file_name")
    )
    file_names_df.write.parquet(f"{folder}/{FILE_NAMES}/all", mode="append")
    needs_escape = line.startswith(BYTE_ORDER_MARK) | line.startswith(GUARD)
    escaped_line = (
        F.when(needs_escape, F.concat(F.lit(GUARD), line))
        .otherwise(line)
        .alias("line_text")
    )
    lines_df.select(file_key, escaped_line).write.partitionBy("file_key").mode(
        "append"
    ).text(folder)
