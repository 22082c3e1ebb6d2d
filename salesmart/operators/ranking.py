"""Exact row numbers, ntiles and running totals that avoid sorting a whole group in one task.

A window that is unpartitioned, or covers a skewed group, sorts all its rows in a single task. This
module instead range-partitions the rows and sorts within each partition. Rows are numbered locally,
and a small table of partition sizes provides the offsets that make those numbers global.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from salesmart.operators.frames import alias_columns, named_struct
from salesmart.operators.joins import join_null_safe
from salesmart.session import checkpoint

Ordering = Sequence[Column | str]

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def _sort_into_partitions(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Sort the rows, adding the partition id (``_run``) and a ``_counter`` consecutive within it.

    Range boundaries are sampled and would change on recomputation, so the result is checkpointed.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        sorted_df.withColumns(
            {
                "_run": F.spark_partition_id(),
                "_counter": F.monotonically_increasing_id(),
            }
        )
    )


def _get_partition_spans(sorted_df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return the row count and first counter value for each group and partition.

    Groups are contiguous, so there are fewer spans than partitions and groups combined.
    """
    return sorted_df.groupBy(*within, "_run").agg(
        *alias_columns(_rows=F.count("*"), _first=F.min("_counter"))
    )


def with_row_number(
    df: DataFrame,
    order_by: Ordering,
    within: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number``. The ordering must have no ties."""
    sorted_df = _sort_into_partitions(df, [*within, *order_by])
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*within).orderBy("_run")
    ) - F.col("_rows")
    offsets = _get_partition_spans(sorted_df, within).withColumn(
        "_offset", preceding_count - F.col("_first")
    )
    if not within:
        offsets = F.broadcast(offsets)  # Only one row per shuffle partition.
    return join_null_safe(sorted_df, offsets, [*within, "_run"]).select(
        *df.columns, (F.col("_counter") + F.col("_offset") + 1).alias(name)
    )


def _get_ntile_boundaries(spans: Sequence[range], num_buckets: int) -> Iterator[int]:
    """Yield the starting counter of each bucket after the first. Larger buckets come first."""
    bucket_size, remainder = divmod(sum(map(len, spans)), num_buckets)
    for bucket in range(1, num_buckets):
        index = bucket * bucket_size + min(bucket, remainder)
        for span in spans:
            if index < len(span):
                yield span[index]
                break
            index -= len(span)


def with_ntiles(
    df: DataFrame, key: str, measures: Mapping[str, Column], num_buckets: int
) -> DataFrame:
    """Add an ``ntile(num_buckets)`` column named after each measure, ascending by measure and key.

    All measures share one distributed sort, from which only the bucket boundary rows are collected.
    Every row is then compared with those boundaries, so ``df`` itself is never shuffled, but it is
    read more than once. ``key`` must be unique and may be null in one row, which sorts first among
    its ties. Rows with a null measure are excluded from that measure's buckets.
    """
    measure_structs = F.array(
        *(
            named_struct(_measure=F.lit(i), _value=value)
            for i, value in enumerate(measures.values())
        )
    )
    sort_columns = ["_measure", "_value", key]
    sorted_df = _sort_into_partitions(
        df.select(key, F.inline(measure_structs)).filter("_value IS NOT NULL"),
        sort_columns,
    )

    spans_by_measure = defaultdict(list)
    for measure_index, _, row_count, first_counter in sorted(
        _get_partition_spans(sorted_df, ["_measure"]).collect()
    ):
        spans_by_measure[measure_index].append(
            range(first_counter, first_counter + row_count)
        )
    boundary_counters = [
        counter
        for spans in spans_by_measure.values()
        for counter in _get_ntile_boundaries(spans, num_buckets)
    ]
    boundaries = (
        sorted_df.filter(F.col("_counter").isin(boundary_counters))
        .select(*sort_columns)
        .collect()
    )

    def is_at_or_after(value: Column, boundary: Row) -> Column:
        _, boundary_value, boundary_key = boundary
        if boundary_key is None:
            return value >= boundary_value
        return F.when(F.col(key) >= boundary_key, value >= boundary_value).otherwise(
            value > boundary_value
        )

    def assign_bucket(index: int, value: Column) -> Column:
        reached_flags = (
            is_at_or_after(value, boundary).cast("int")
            for boundary in boundaries
            if boundary[0] == index
        )
        return sum(reached_flags, F.when(value.isNotNull(), 1))

    return df.withColumns(
        {name: assign_bucket(i, measures[name]) for i, name in enumerate(measures)}
    )


def with_running_totals(
    df: DataFrame,
    value_columns: Sequence[str],
    order_by: Ordering,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_running``, the inclusive cumulative sum, and ``<column>_total`` per group."""
    sorted_df = _sort_into_partitions(df, [*within, *order_by])
    span_keys = [*within, "_run"]
    group_window = Window.partitionBy(*within)
    preceding_partitions_window = group_window.orderBy("_run").rowsBetween(
        Window.unboundedPreceding, -1
    )
    current_partition_window = (
        Window.partitionBy(*span_keys)
        .orderBy("_counter")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = (
        sorted_df.groupBy(*span_keys)
        .agg(*(F.sum(name).alias(name) for name in value_columns))
        .select(
            *span_keys,
            *(
                F.sum(name).over(preceding_partitions_window).alias(f"_before_{name}")
                for name in value_columns
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in value_columns
            ),
        )
    )
    running_totals = {
        f"{name}_running": F.coalesce(f"_before_{name}", F.lit(0))
        + F.sum(name).over(current_partition_window)
        for name in value_columns
    }
    return join_null_safe(sorted_df, offsets, span_keys).select(
        *df.columns,
        *alias_columns(**running_totals),
        *(f"{name}_total" for name in value_columns),
    )


def top_n(
    df: DataFrame, order_by: Ordering, n: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows with their ``position``, per group if ``within`` is given.

    Each task keeps only its local top rows before the shuffle. Spark does this only up to the
    window group limit threshold, so a larger ``n`` filters the distributed ranking instead.
    """
    if n >= int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        ranked = with_row_number(df, order_by, within)
    else:
        position = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
        candidates = df if within else df.orderBy(*order_by).limit(n)
        ranked = candidates.withColumn("position", position)
    top_rows = ranked.filter(F.col("position") <= n)
    return top_rows.withColumn("position", F.col("position").cast("int"))


def summary_row_number(*order_by: Column | str) -> Column:
    """Number the rows of a small summary with one row per label, such as a category or region."""
    return F.row_number().over(Window.orderBy(*order_by))


def over_summary_rows(aggregate: Column) -> Column:
    """Apply an aggregate as a window over all rows of a small summary with one row per label."""
    return aggregate.over(Window.partitionBy())
