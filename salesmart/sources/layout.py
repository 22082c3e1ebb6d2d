"""Physical table layout (partitioning and clustering) and its catalog metadata."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, isqrt
from statistics import median_low

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.model import Table

KEY_PROPERTY = "salesmart.key"
CLUSTER_BY_PROPERTY = "salesmart.cluster_by"
CHANGE_TRACKING_PROPERTY = "salesmart.change_tracking"
PREVIOUS_LOCATION_PROPERTY = "salesmart.previous_location"
PARTITIONING_PROPERTY = "salesmart.slicing"
HOT_KEYS_PROPERTY = "salesmart.hot_keys"

# A Hive metastore can't filter on a partition column whose name starts with an underscore.
SLICE, WRITE = "key_slice", "written_as"
PARTITIONS_SUFFIX = "__slices"

TARGET_PARTITION_BYTES = 2**30
FIELD_BYTES = 8
MIN_SLICES, MAX_SLICES = 4, 4096
MIN_SLICE_WIDTH, MAX_SLICE_WIDTH = 2**12, 2**62

# Each extra partition is assumed to cost as much as rewriting this many rows.
PARTITION_OVERHEAD_ROWS = 2**13
ID_QUANTILES = 256


def get_sort_columns(table: Table) -> list[str]:
    """Return the cluster columns followed by the key, so a skewed value can span many files."""
    return (
        list(dict.fromkeys([*table.cluster_by, *table.key])) if table.cluster_by else []
    )


def cluster_rows(
    df: DataFrame, columns: Sequence[str], num_files: int | None = None
) -> DataFrame:
    """Range-partition and sort rows so each output file covers a narrow range of ``columns``.

    This lets scans skip files using Parquet statistics. Unless ``num_files`` is given, Spark
    derives the file count from the size of the data.
    """
    if not columns:
        return df.repartition(num_files) if num_files else df
    count_args = [num_files] if num_files else []
    return df.repartitionByRange(*count_args, *columns).sortWithinPartitions(*columns)


def _estimate_dense_id_span(df: DataFrame, key: str) -> int:
    """Estimate the span from the minimum to the maximum id, excluding sparse ranges."""
    probabilities = [i / ID_QUANTILES for i in range(ID_QUANTILES + 1)]
    quantiles = map(int, df.approxQuantile(key, probabilities, 0.1 / ID_QUANTILES))
    gaps = [high - low for low, high in pairwise(quantiles) if high > low]
    median_gap = median_low(gaps or [0])
    return sum(gap if gap <= 8 * median_gap else median_gap for gap in gaps)


@dataclass(frozen=True)
class RangePartitioning:
    """Partitions a table by its leading key column, so a merge rewrites only affected partitions.

    Ids are assigned in ascending order and recent ones change most, so ``width`` consecutive
    ids share a partition. Partition ids wrap around at ``count``, which bounds the number
    of partitions.
    """

    width: int | None = None
    count: int = 1024

    def fitted(self, df: DataFrame, key: str) -> RangePartitioning:
        """Return a partitioning with ``width`` derived from the data, unless it is already set.

        Aims for several partitions at any table size, each at most about
        ``TARGET_PARTITION_BYTES``. Their number grows with the square root of the row count, so a
        load rewrites a smaller fraction of a larger table. Outlier ids and gaps between id ranges
        don't widen the partitions, and ``count`` leaves room for the table to grow.
        """
        if self.width:
            return self
        key_stats = F.count(key), F.min(key), F.max(key)
        row_count, min_id, max_id = (value or 0 for value in df.agg(*key_stats).first())
        span = max_id - min_id
        if span > max(2 * row_count, MIN_SLICES * MIN_SLICE_WIDTH):
            span = _estimate_dense_id_span(df, key)
        count_by_size = ceil(
            row_count * len(df.columns) * FIELD_BYTES / TARGET_PARTITION_BYTES
        )
        target_count = max(count_by_size, isqrt(row_count // PARTITION_OVERHEAD_ROWS))
        num_partitions = min(max(target_count, MIN_SLICES), MAX_SLICES)
        width = min(max(span // num_partitions + 1, MIN_SLICE_WIDTH), MAX_SLICE_WIDTH)
        return RangePartitioning(width, max(self.count, 4 * num_partitions))

    def of(self, key: str) -> Column:
        """Return the partition id expression for the ``key`` column."""
        range_index = F.call_function(
            "div", F.coalesce(key, F.lit(0)), F.lit(self.width)
        )
        return F.pmod(range_index, F.lit(self.count)).cast("int")

    def arranged(self, df: DataFrame, table: Table) -> DataFrame:
        """Add the partition column and cluster rows within it. Large partitions span many files."""
        partitioned_df = df.withColumn(SLICE, self.of(table.key[0]))
        return cluster_rows(
            partitioned_df, [SLICE, *(get_sort_columns(table) or table.key)]
        )

    def touched(self, df: DataFrame, key: str) -> list[int]:
        """Return the distinct partition ids (at most ``count``) for the keys in ``df``."""
        return [row[0] for row in df.select(self.of(key)).distinct().collect()]


DEFAULT_PARTITIONING = RangePartitioning()


def build_partition_predicate(write_ids: Mapping[int, str]) -> str:
    """Build the SQL predicate that selects the current write of each partition."""
    entries = ",".join(
        f"{partition_id}:{write_id}"
        for partition_id, write_id in sorted(write_ids.items())
    )
    return f"{WRITE} = try_element_at(str_to_map('{entries}'), string({SLICE}))"


def parse_partition_predicate(statement: str) -> dict[int, str]:
    """Parse each partition's write id from SQL containing a ``build_partition_predicate`` result."""
    return {
        int(partition_id): write_id
        for partition_id, write_id in re.findall(r"(\d+):([\w-]+)", statement)
    }


def to_table_properties(
    table: Table, slicing: RangePartitioning | None = None
) -> dict[str, str]:
    """Serialize a table definition to catalog properties, which ``TableInfo`` reads back."""
    properties = {
        KEY_PROPERTY: ",".join(table.key),
        CLUSTER_BY_PROPERTY: ",".join(table.cluster_by),
        CHANGE_TRACKING_PROPERTY: str(table.track_changes).lower(),
    }
    if slicing:
        properties[PARTITIONING_PROPERTY] = f"{slicing.width},{slicing.count}"
    return properties


@dataclass(frozen=True)
class TableInfo:
    """Catalog metadata for a table."""

    name: str
    location: str
    properties: Mapping[str, str]
    comment: str | None
    column_comments: Mapping[str, str | None]
    row_count: int | None
    size_bytes: int | None
    slices: Mapping[int, str]

    def listed(self, name: str) -> tuple[str, ...]:
        """Parse a comma-separated table property into a tuple."""
        return tuple(filter(None, self.properties.get(name, "").split(",")))

    @property
    def table(self) -> Table:
        """The table definition stored in the catalog."""
        track_changes = self.properties.get(CHANGE_TRACKING_PROPERTY) == "true"
        return Table(
            self.name,
            self.listed(KEY_PROPERTY),
            self.listed(CLUSTER_BY_PROPERTY),
            track_changes,
        )

    @property
    def slicing(self) -> RangePartitioning | None:
        """The table's range partitioning, or None if it is unpartitioned."""
        return (
            RangePartitioning(*map(int, self.listed(PARTITIONING_PROPERTY)))
            if self.listed(PARTITIONING_PROPERTY)
            else None
        )
