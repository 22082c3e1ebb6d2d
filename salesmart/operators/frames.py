"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression with its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def named_struct(**fields: Column) -> Column:
    """Build a struct column with one field per keyword argument."""
    return F.struct(*alias_columns(**fields))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_aggregates(*aggregates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine aggregates column-wise. Each input must have one row per value of ``by``."""
    unioned = union_all(aggregates)
    value_columns = [name for name in unioned.columns if name not in by]
    return unioned.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in value_columns)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that its rows become constants in the query plan."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def labels(spark: SparkSession, column: str, values: Iterable[str]) -> DataFrame:
    """Create one row per value. Combine with an aggregate to include its empty groups."""
    return create_literal_df(spark, ([value] for value in values), f"{column} string")


def matches_selection(column: str, values: Sequence[str]) -> Column:
    """Build a filter that matches the selected values, or every row if nothing is selected."""
    return F.col(column).isin(*values) if values else F.lit(True)
