"""Copy-on-write Parquet tables in a single namespace of the Spark catalog.

Plain Parquet has no transactions, so every write goes to a new folder and is committed by one
catalog statement that points the table at it. A failure at any point leaves the table in its old or
its new state, and running queries finish on the files they started with. A single writer per table
is assumed.

A partitioned table is a view that selects the current write of each partition from the backing
table ``<name>__slices``. A merge adds partitions that are not yet visible to readers, then commits
them by redefining the view in one statement.
"""

from __future__ import annotations

import hashlib
import json
import time
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.model import Table, to_ddl_schema
from salesmart.operators.changes import (
    compute_change_feed,
    upserted,
    with_changes_applied,
)
from salesmart.operators.cleaning import (
    violates_rule,
    get_latest_per_key,
    satisfies_rules,
)
from salesmart.operators.joins import find_hot_keys, set_hot_key_metadata
from salesmart.session import COMPRESSION, create_scratch_dir
from salesmart.sources.filesystem import ManagedFolder, list_dir
from salesmart.sources.layout import (
    CHANGE_TRACKING_PROPERTY,
    HOT_KEYS_PROPERTY,
    PREVIOUS_LOCATION_PROPERTY,
    SLICE,
    PARTITIONS_SUFFIX,
    WRITE,
    RangePartitioning,
    TableInfo,
    build_partition_predicate,
    cluster_rows,
    get_sort_columns,
    to_table_properties,
    parse_partition_predicate,
)

_TIEBREAKER_COLUMN = "_wins_tie"


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """Manages the tables of one namespace, creating it (at ``location``, if given) when missing."""

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.namespace = ".".join(map(quoted, namespace.split(".")))
        location_clause = " LOCATION :location" if location else ""
        self.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}{location_clause}",
            location=location,
        )
        self.location = spark.catalog.getDatabase(self.namespace).locationUri
        self._opened_at: dict[str, str | None] = {}
        self._in_use: dict[tuple[str, str], ManagedFolder | None] = {}
        self._superseded: dict[ManagedFolder, tuple[str, float]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty namespace on shared storage whose files last until the application ends."""
        return cls(
            spark,
            f"salesmart_scratch_{uuid4().hex}",
            create_scratch_dir(spark, "warehouse"),
        )

    def sql(self, statement: str, **params: object) -> DataFrame:
        """Run a SQL statement, binding ``params`` to its ``:name`` parameter markers."""
        return self.spark.sql(statement, args=params)

    def qualified(self, name: str) -> str:
        """Return the quoted, qualified name of a table, view or function in this namespace."""
        return f"{self.namespace}.{quoted(name)}"

    def exists(self, name: str) -> bool:
        """Return whether the table or view exists in this namespace."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def table_names(self, prefix: str = "") -> list[str]:
        """Return the sorted table names that start with ``prefix``, excluding ordinary views."""
        tables = {
            row.tableName
            for row in self.sql(f"SHOW TABLES IN {self.namespace}").collect()
        }
        views = {
            row.viewName
            for row in self.sql(f"SHOW VIEWS IN {self.namespace}").collect()
        }
        partitioned = {name for name in views if name + PARTITIONS_SUFFIX in tables}
        unpartitioned = {
            name for name in tables - views if not name.endswith(PARTITIONS_SUFFIX)
        }
        return sorted(
            name for name in unpartitioned | partitioned if name.startswith(prefix)
        )

    def describe(self, name: str) -> TableInfo:
        """Read a table's catalog metadata."""
        metadata = self._entry(name)
        view_text = metadata.get("view_text", "")
        if PARTITIONS_SUFFIX in view_text:
            metadata = self._entry(name + PARTITIONS_SUFFIX)
        columns = [
            column
            for column in metadata["columns"]
            if column["name"] not in (SLICE, WRITE)
        ]
        statistics = metadata.get("statistics", {})
        return TableInfo(
            name=name,
            location=metadata.get("location", ""),
            properties=metadata.get("table_properties", {}),
            comment=metadata.get("comment"),
            column_comments={
                column["name"]: column.get("comment") for column in columns
            },
            row_count=statistics.get("num_rows"),
            size_bytes=statistics.get("size_in_bytes"),
            slices=parse_partition_predicate(view_text),
        )

    def revision(self, names: Sequence[str]) -> str:
        """Return a digest that changes whenever one of these tables is created or written."""
        table_infos = (self.describe(name) for name in names if self.exists(name))
        state = [
            (info.name, info.location, sorted(info.slices.items()))
            for info in table_infos
        ]
        return hashlib.sha256(json.dumps(state).encode()).hexdigest()

    def set_properties(self, name: str, properties: Mapping[str, str]) -> None:
        """Set the given table properties, leaving the others unchanged."""
        backing_table = (
            name + PARTITIONS_SUFFIX if self.describe(name).slicing else name
        )
        assignments, params = _build_tblproperties(properties)
        self.sql(
            f"ALTER TABLE {self.qualified(backing_table)} SET TBLPROPERTIES ({assignments})",
            **params,
        )

    def read(self, name: str) -> DataFrame:
        """Read a table snapshot, with hot key metadata if known. Later writes don't affect it."""
        info = self.describe(name)
        qualified_name = self.qualified(name)
        if self._opened_at.get(name) != info.location:
            # A session caches a table's location, which another session may have changed.
            self.spark.catalog.refreshTable(qualified_name)
            self._opened_at[name] = info.location
        df = self.spark.table(qualified_name)
        if hot_keys := info.properties.get(HOT_KEYS_PROPERTY):
            return set_hot_key_metadata(df, json.loads(hot_keys), info.table.key[0])
        return df

    def read_near(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the partitions that may contain these keys, or the whole table if unpartitioned."""
        info = self.describe(table.name)
        if len(info.slices) <= 1:
            return self.read(table.name)
        return self._read_slices(info, info.slicing.touched(keys_df, table.key[0]))

    def read_previous(self, name: str) -> DataFrame:
        """Read the snapshot of a change-tracked table from before its latest write."""
        info = self.describe(name)
        if not info.table.track_changes:
            raise ValueError(f"{name} doesn't track its changes")
        current_df = self.read(name)
        if previous_location := info.properties.get(PREVIOUS_LOCATION_PROPERTY):
            return self.spark.read.schema(current_df.schema).parquet(previous_location)
        return current_df.limit(0)

    def last_changes(self, name: str) -> DataFrame:
        """Return the change feed for the latest write to a change-tracked table."""
        return compute_change_feed(
            self.read_previous(name), self.read(name), self.describe(name).table.key
        )

    def replace(
        self, table: Table, df: DataFrame, files: int | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows.

        Comments and other properties are preserved if the schema is unchanged. Otherwise the table
        is dropped and recreated, so it is briefly missing from the catalog.
        """
        qualified_name = self.qualified(table.name)
        info = self._own_table(table.name)
        schema_matches = info and self.read(table.name).dtypes == df.dtypes
        if schema_matches and info.slicing:
            self._switch_slices(
                table, info.slicing.arranged(df, table), info.slices, {}
            )
            return self.read(table.name)

        folder = self._write(
            table.name, cluster_rows(df, get_sort_columns(table), files)
        )
        properties = to_table_properties(table)
        if schema_matches:
            if table.track_changes:
                properties[PREVIOUS_LOCATION_PROPERTY] = info.location
            if not properties.items() <= info.properties.items():
                self.set_properties(table.name, properties)
            self.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION :folder", folder=folder.path
            )
            if table.track_changes:
                self._occupy(
                    table.name, "previous", self._in_use.get((table.name, "current"))
                )
        else:
            if info:  # The table is external, so dropping it keeps its files.
                self.sql(f"DROP {'VIEW' if info.slicing else 'TABLE'} {qualified_name}")
            self._register(table.name, df, folder.path, properties)
        self._occupy(table.name, "current", folder)
        return self.read(table.name)

    def reorganise(self, name: str, files: int) -> None:
        """Compact a table into at most ``files`` clustered files without changing its rows."""
        info = self._own_table(name)
        if info is None or info.slicing:
            raise ValueError(
                f"{name} is missing or sliced; merges already rewrite slices whole"
            )
        folder = self._write(
            name, cluster_rows(self.read(name), get_sort_columns(info.table), files)
        )
        self.sql(
            f"ALTER TABLE {self.qualified(name)} SET LOCATION :folder",
            folder=folder.path,
        )
        self._occupy(name, "current", folder)

    def upsert(
        self,
        table: Table,
        source_df: DataFrame,
        slicing: RangePartitioning | None = None,
    ) -> int:
        """Update matched rows, insert the rest, and return the source row count. Never deletes.

        A missing table is created, partitioned by ``slicing`` if given. A source with null or
        duplicate keys is rejected, because there is no rule for choosing between rows. The source
        is read several times, so it should be materialized or checkpointed.
        """
        row_count, distinct_key_count, null_key_count = source_df.agg(
            F.count("*"),
            F.count_distinct(*table.key),
            F.count_if(
                violates_rule(
                    satisfies_rules(f"{quoted(name)} IS NOT NULL" for name in table.key)
                )
            ),
        ).first()
        if row_count != distinct_key_count:
            raise ValueError(
                f"Source for {table.name} has {null_key_count} rows with a null key "
                f"and {row_count - distinct_key_count - null_key_count} that repeat a key"
            )
        info = self._own_table(table.name)
        if not info or not info.slicing:
            self._merge(
                table,
                source_df,
                lambda target_df: upserted(target_df, source_df, table.key),
                slicing,
            )
        elif affected_partitions := info.slicing.touched(source_df, table.key[0]):
            candidates_df = _union_merge_candidates(
                self._read_slices(info, affected_partitions), source_df, held_wins=False
            )
            self._rewrite_slices(
                table,
                info,
                affected_partitions,
                _deduplicate_for_write(candidates_df, table, info.slicing, []),
            )
        return row_count

    def upsert_newer(
        self,
        table: Table,
        source_df: DataFrame,
        version: Sequence[str],
        slicing: RangePartitioning | None = None,
    ) -> None:
        """Upsert source rows, keeping the highest version of each key across target and source.

        The target row wins ties. Loads are idempotent and order-independent, and rewrite only the
        partitions for which they have newer data. A missing table is created, partitioned by
        ``slicing`` if given; an existing one keeps its layout.
        """
        info = self._own_table(table.name)
        leading_key = table.key[0]
        slicing = (
            info.slicing if info else slicing and slicing.fitted(source_df, leading_key)
        )
        if not slicing:
            candidates_df = _union_merge_candidates(
                self.read(table.name) if info else source_df.limit(0), source_df
            )
            latest_df = get_latest_per_key(
                candidates_df, table.key, [*version, _TIEBREAKER_COLUMN]
            )
            self.replace(table, latest_df.drop(_TIEBREAKER_COLUMN))
            return
        if find_hot_keys(source_df, [leading_key])[
            leading_key
        ]:  # Deduplicate early, or a hot key skews one task.
            source_df = get_latest_per_key(source_df, table.key, version)
        if not info:
            initial_df = _union_merge_candidates(source_df.limit(0), source_df)
            self._create_sliced(
                table,
                _deduplicate_for_write(initial_df, table, slicing, version),
                slicing,
            )
        elif stale_partitions := self._outdated_slices(table, info, source_df, version):
            incoming_df = source_df.filter(
                slicing.of(leading_key).isin(stale_partitions)
            )
            candidates_df = _union_merge_candidates(
                self._read_slices(info, stale_partitions), incoming_df
            )
            self._rewrite_slices(
                table,
                info,
                stale_partitions,
                _deduplicate_for_write(candidates_df, table, slicing, version),
            )

    def apply_changes(self, table: Table, changes_df: DataFrame) -> None:
        """Apply a change feed to an existing table."""
        if not self.exists(table.name):
            raise ValueError(f"There is no table {table.name} to apply changes to")
        self._merge(
            table,
            changes_df,
            lambda target_df: with_changes_applied(target_df, changes_df, table.key),
        )

    def retired_folders(self, name: str) -> list[str]:
        """List a table's folders that the catalog no longer references. Call only between writes."""
        info = self.describe(name)
        referenced_locations = [
            info.location,
            info.properties.get(PREVIOUS_LOCATION_PROPERTY, ""),
            *info.slices.values(),
        ]
        path_segments = {
            segment
            for location in referenced_locations
            for segment in location.split("/")
        }
        table_root = f"{self.location}/{name}"
        return [
            f"{table_root}/{folder}"
            for folder in list_dir(self.spark, table_root)
            if folder not in path_segments
        ]

    def discard_superseded(self, retention: timedelta = timedelta(hours=1)) -> None:
        """Delete folders that this instance wrote and then replaced at least ``retention`` ago."""
        cutoff = time.monotonic() - retention.total_seconds()
        for folder, (name, superseded_at) in list(self._superseded.items()):
            if superseded_at <= cutoff:
                if self.exists(backing_table := name + PARTITIONS_SUFFIX):
                    partition_spec = f"PARTITION ({WRITE} = '{folder.name}')"
                    self.sql(
                        f"ALTER TABLE {self.qualified(backing_table)} DROP IF EXISTS {partition_spec}"
                    )
                folder.remove()
                del self._superseded[folder]

    def _merge(
        self,
        table: Table,
        source_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        slicing: RangePartitioning | None = None,
    ) -> None:
        """Write the result of ``merge_fn``, whose input includes all target rows with a source key."""
        info = self._own_table(table.name)
        if not info and slicing:
            partitioning = slicing.fitted(source_df, table.key[0])
            self._create_sliced(
                table,
                partitioning.arranged(merge_fn(source_df.limit(0)), table),
                partitioning,
            )
        elif not info or not info.slicing:
            self.replace(
                table, merge_fn(self.read(table.name) if info else source_df.limit(0))
            )
        elif affected_partitions := info.slicing.touched(source_df, table.key[0]):
            merged_df = info.slicing.arranged(
                merge_fn(self._read_slices(info, affected_partitions)), table
            )
            self._rewrite_slices(table, info, affected_partitions, merged_df)

    def _outdated_slices(
        self,
        table: Table,
        info: TableInfo,
        source_df: DataFrame,
        version: Sequence[str],
    ) -> list[int]:
        """Return the partitions for which the source has a new key or a newer version.

        A source version above a partition's maximum marks it as stale without shuffling rows. The
        remaining partitions are checked with an anti join on keys and versions only.
        """
        slicing, leading_key = info.slicing, table.key[0]
        candidates_df = _union_merge_candidates(
            self._read_slices(info, slicing.touched(source_df, leading_key)), source_df
        )
        is_target = F.col(_TIEBREAKER_COLUMN)
        version_col = F.col(version[0])
        source_is_newer = ~F.max(is_target) | (
            F.max(F.when(~is_target, version_col))
            > F.max(F.when(is_target, version_col))
        )
        stale_flags = (
            candidates_df.groupBy(slicing.of(leading_key))
            .agg(source_is_newer)
            .collect()
        )
        stale_partitions = [
            partition_id for partition_id, is_stale in stale_flags if is_stale
        ]
        if not (
            partitions_to_check := [
                partition_id for partition_id, is_stale in stale_flags if not is_stale
            ]
        ):
            return stale_partitions

        target_df = self._read_slices(info, partitions_to_check).select(
            *(F.col(name).alias(f"_held_{name}") for name in table.key),
            F.struct(*version).alias("_held"),
        )
        key_conditions = [
            F.col(name).eqNullSafe(F.col(f"_held_{name}")) for name in table.key
        ]
        incoming_df = source_df.filter(
            slicing.of(leading_key).isin(partitions_to_check)
        )
        newer_df = incoming_df.join(
            target_df,
            [*key_conditions, F.struct(*version) <= F.col("_held")],
            "left_anti",
        )
        return stale_partitions + slicing.touched(newer_df, leading_key)

    def _rewrite_slices(
        self, table: Table, info: TableInfo, partition_ids: Sequence[int], df: DataFrame
    ) -> None:
        retained_partitions = {
            partition_id: info.slices[partition_id]
            for partition_id in info.slices.keys() - partition_ids
        }
        self._switch_slices(table, df, info.slices, retained_partitions)

    def _create_sliced(
        self, table: Table, df: DataFrame, slicing: RangePartitioning
    ) -> None:
        backing_table = table.name + PARTITIONS_SUFFIX
        table_root = f"{self.location}/{table.name}"
        properties = to_table_properties(table, slicing)
        if self._own_table(
            backing_table
        ):  # Left by an interrupted run. It is external, so its files remain.
            self.sql(f"DROP TABLE {self.qualified(backing_table)}")
        self._register(
            backing_table, df.withColumn(WRITE, F.lit("")), table_root, properties
        )
        self._switch_slices(table, df, None, {})

    def _entry(self, name: str) -> dict[str, Any]:
        [(metadata_json,)] = self.sql(
            f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON"
        ).collect()
        return json.loads(metadata_json)

    def _own_table(self, name: str) -> TableInfo | None:
        """Return a write target's metadata, or None if missing. Raise if another writer owns it."""
        if not self.exists(name):
            return None
        info = self.describe(name)
        if CHANGE_TRACKING_PROPERTY not in info.properties:
            raise ValueError(
                f"{name} is written by something else and can only be read here"
            )
        return info

    def _read_slices(self, info: TableInfo, partition_ids: Sequence[int]) -> DataFrame:
        write_ids = {
            partition_id: info.slices[partition_id]
            for partition_id in info.slices.keys() & partition_ids
        }
        backing_df = self.spark.table(self.qualified(info.name + PARTITIONS_SUFFIX))
        return backing_df.filter(build_partition_predicate(write_ids)).drop(
            SLICE, WRITE
        )

    def _switch_slices(
        self,
        table: Table,
        df: DataFrame,
        old_partitions: Mapping[int, str] | None,
        retained_partitions: Mapping[int, str],
    ) -> None:
        """Write partitioned rows, then atomically point the view at them and ``retained_partitions``.

        ``old_partitions`` are the partitions before this write, or None if the view doesn't exist yet.
        """
        folder = self._write(table.name, df)
        backing_table = self.qualified(table.name + PARTITIONS_SUFFIX)
        partition_dirs = [
            name for name in list_dir(self.spark, folder.path) if name.startswith(SLICE)
        ]
        new_partition_paths = {
            int(dir_name.partition("=")[2]): f"{folder.path}/{dir_name}"
            for dir_name in partition_dirs
        }
        if new_partition_paths:
            partition_specs = " ".join(
                f"PARTITION ({SLICE} = {partition_id}, {WRITE} = '{folder.name}') LOCATION :path{partition_id}"
                for partition_id in new_partition_paths
            )
            path_params = {
                f"path{partition_id}": path
                for partition_id, path in new_partition_paths.items()
            }
            self.sql(
                f"ALTER TABLE {backing_table} ADD {partition_specs}", **path_params
            )

        columns = ", ".join(quoted(name) for name in df.columns if name != SLICE)
        predicate = build_partition_predicate(
            {**retained_partitions, **dict.fromkeys(new_partition_paths, folder.name)}
        )
        self.sql(
            f"{'CREATE' if old_partitions is None else 'ALTER'} VIEW {self.qualified(table.name)} "
            f"AS SELECT {columns} FROM {backing_table} WHERE {predicate}"
        )
        for partition_id in {
            *(old_partitions or {}),
            *new_partition_paths,
        } - retained_partitions.keys():
            self._occupy(
                table.name,
                f"{SLICE}={partition_id}",
                folder if partition_id in new_partition_paths else None,
            )

    def _write(self, name: str, df: DataFrame) -> ManagedFolder:
        written_at = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        folder = ManagedFolder(self.spark, f"{self.location}/{name}", written_at)
        partition_columns = [SLICE] if SLICE in df.columns else None
        df.write.parquet(
            folder.path,
            "append",
            partitionBy=partition_columns,
            compression=COMPRESSION,
        )
        return folder

    def _register(
        self, name: str, df: DataFrame, location: str, properties: Mapping[str, str]
    ) -> None:
        partition_clause = (
            f"PARTITIONED BY ({SLICE}, {WRITE})" if SLICE in df.columns else ""
        )
        assignments, params = _build_tblproperties(properties)
        self.sql(
            f"CREATE TABLE {self.qualified(name)} ({to_ddl_schema(dict(df.dtypes))}) USING parquet "
            f"{partition_clause} LOCATION :location TBLPROPERTIES ({assignments})",
            location=location,
            **params,
        )

    def _occupy(self, name: str, slot: str, folder: ManagedFolder | None) -> None:
        """Record that ``folder`` now holds a table's current or previous snapshot, or a partition.

        The folder it replaces is marked as superseded if nothing else references it.
        """
        old_folder = self._in_use.get((name, slot))
        self._in_use[name, slot] = folder
        if old_folder and old_folder not in list(self._in_use.values()):
            self._superseded[old_folder] = name, time.monotonic()


def _union_merge_candidates(
    target_df: DataFrame, source_df: DataFrame, held_wins: bool = True
) -> DataFrame:
    """Union target and source rows with a tiebreaker flag that favors the target if ``held_wins``."""
    incoming_df = source_df.withColumn(_TIEBREAKER_COLUMN, F.lit(not held_wins))
    return target_df.withColumn(_TIEBREAKER_COLUMN, F.lit(held_wins)).unionByName(
        incoming_df
    )


def _deduplicate_for_write(
    df: DataFrame, table: Table, slicing: RangePartitioning, version: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key, using one shuffle for both deduplication and file layout.

    Each output file then holds a range of a partition's keys, sorted by the cluster columns.
    """
    shuffle_keys = [SLICE, *table.key]
    repartitioned_df = df.withColumn(
        SLICE, slicing.of(table.key[0])
    ).repartitionByRange(*shuffle_keys)
    latest_df = get_latest_per_key(
        repartitioned_df, shuffle_keys, [*version, _TIEBREAKER_COLUMN]
    ).drop(_TIEBREAKER_COLUMN)
    return latest_df.sortWithinPartitions(
        SLICE, *(get_sort_columns(table) or table.key)
    )


def _build_tblproperties(properties: Mapping[str, str]) -> tuple[str, dict[str, str]]:
    """Build the body of a TBLPROPERTIES clause and the values for its parameter markers."""
    assignments = ", ".join(
        f"'{name}' = :value{i}" for i, name in enumerate(properties)
    )
    return assignments, {
        f"value{i}": value for i, value in enumerate(properties.values())
    }
