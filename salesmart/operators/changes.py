"""Compute row-level changes between two snapshots of a keyed table and apply them to a replica.

All comparisons are null-safe, for both keys and values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.frames import alias_columns, named_struct
from salesmart.operators.joins import join_null_safe

CHANGE_TYPE_COLUMN = "change_type"
INSERT, DELETE = "insert", "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"

ACTIONS = ("inserted", "updated", "deleted", "unchanged")


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash, cast to decimal so it can be summed without overflow."""
    values = [F.col(name) for name in columns]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.xxhash64(*values, *map(F.isnull, values)).cast("decimal(20,0)")


def have_same_rows(old: DataFrame, new: DataFrame) -> bool:
    """Check whether two snapshots have the same rows, including duplicates, by summing 64-bit hashes.

    This requires no key and does not shuffle the input rows.
    """
    hash_col = row_hash(new.columns)
    signed_hashes_df = new.select(hash_col.alias("digest")).union(old.select(-hash_col))
    return not signed_hashes_df.agg(F.sum("digest")).first()[0]


def compare(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key in either snapshot, with ``old`` and ``new`` structs and an ``action``.

    Only the columns of ``new`` are compared. A row missing from a snapshot is a null struct.
    """
    old_row, new_row = F.col("old"), F.col("new")
    joined_df = old.select(F.struct(*new.columns).alias("old")).join(
        new.select(F.struct(*new.columns).alias("new")),
        [old_row[name].eqNullSafe(new_row[name]) for name in key],
        "full",
    )
    action = (
        F.when(old_row.isNull(), "inserted")
        .when(new_row.isNull(), "deleted")
        .when(old_row == new_row, "unchanged")
        .otherwise("updated")
    )
    key_cols = (F.coalesce(new_row[name], old_row[name]).alias(name) for name in key)
    return joined_df.select(*key_cols, old_row, new_row, action.alias("action"))


def compare_stored(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like ``compare``, but for two unfiltered reads of the same stored table with unique keys.

    Data files are immutable, so rows in files shared by both snapshots are unchanged and skip the join.
    """
    shared_files = sorted(set(old.inputFiles()) & set(new.inputFiles()))
    if not shared_files:
        return compare(old, new, key)
    is_shared = F.input_file_name().isin(shared_files)
    row = F.struct(*new.columns)
    unchanged_df = new.filter(is_shared).select(
        *key, *alias_columns(old=row, new=row, action=F.lit("unchanged"))
    )
    return compare(old.filter(~is_shared), new.filter(~is_shared), key).unionByName(
        unchanged_df
    )


def count_changes(
    old: DataFrame,
    new: DataFrame,
    key: Sequence[str],
    compare_fn: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame] = compare,
) -> DataFrame:
    """Return a single row with the row counts of both snapshots and the number of keys per action."""
    return compare_fn(old, new, key).agg(
        F.count("old").alias("rows_before"),
        F.count("new").alias("rows_after"),
        *(F.count_if(F.col("action") == action).alias(action) for action in ACTIONS),
    )


def compute_change_feed(
    old: DataFrame, new: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the inserts, deletes and update pre- and post-images that turn ``old`` into ``new``."""

    def build_change(change_type: str, image_column: str) -> Column:
        return named_struct(change_type=F.lit(change_type), image=F.col(image_column))

    action = F.col("action")
    changes = (
        F.when(action == "inserted", F.array(build_change(INSERT, "new")))
        .when(action == "deleted", F.array(build_change(DELETE, "old")))
        .when(
            action == "updated",
            F.array(build_change(PREIMAGE, "old"), build_change(POSTIMAGE, "new")),
        )
    )
    return (
        compare(old, new, key)
        .select(F.inline(changes))
        .select(CHANGE_TYPE_COLUMN, "image.*")
    )


def upserted(
    target_df: DataFrame, source_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert the source into the target, replacing matched rows in full and inserting the rest."""
    return join_null_safe(
        target_df, source_df.select(*key), key, "left_anti"
    ).unionByName(source_df)


def with_changes_applied(
    target_df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply the output of one ``compute_change_feed`` call to the target. This is idempotent."""
    unchanged_df = join_null_safe(target_df, changes_df.select(*key), key, "left_anti")
    upserts_df = changes_df.filter(F.col(CHANGE_TYPE_COLUMN).isin(INSERT, POSTIMAGE))
    return unchanged_df.unionByName(upserts_df.drop(CHANGE_TYPE_COLUMN))
