"""Replicates an entity by key from a change data capture (CDC) stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.model import Entity, Table
from salesmart.operators.changes import CHANGE_TYPE_COLUMN, DELETE, INSERT, POSTIMAGE
from salesmart.sources.layout import DEFAULT_PARTITIONING, RangePartitioning
from salesmart.sources.warehouse import Warehouse, quoted
from salesmart.streaming.runner import run_foreach_batch

# Ascending precedence for changes within one commit. Other change types are ignored.
CHANGE_TYPE_PRECEDENCE = (DELETE, INSERT, POSTIMAGE)


class StreamingReplica:
    """A CDC replica of an entity, exposed as the view ``replica_<entity>``.

    The backing table stores the latest change for each id. Deletes are retained as tombstones so
    that an older, late-arriving change cannot restore a deleted row.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        entity: Entity,
        slicing: RangePartitioning = DEFAULT_PARTITIONING,
    ) -> None:
        self.warehouse = warehouse
        self.slicing = slicing
        self.columns = [*entity.columns, "commit_version"]
        self.view = f"replica_{entity.name}"
        self.table = Table(f"{self.view}_decisions", (entity.key,), (entity.key,))

    def start_from(self, snapshot: DataFrame) -> None:
        """Load the initial snapshot with a null commit version, so any change supersedes it."""
        cdc_columns = {
            "commit_version": F.lit(None).cast("bigint"),
            CHANGE_TYPE_COLUMN: F.lit(INSERT),
        }
        self.apply(snapshot.withColumns(cdc_columns))
        self.warehouse.sql(
            f"CREATE OR REPLACE VIEW {self.warehouse.qualified(self.view)} AS "
            f"SELECT {', '.join(map(quoted, self.columns))} "
            f"FROM {self.warehouse.qualified(self.table.name)} WHERE {CHANGE_TYPE_COLUMN} != '{DELETE}'"
        )

    def apply(self, changes: DataFrame) -> None:
        """Upsert a batch of changes. Tolerates reordering and duplicates, even across batches."""
        precedence = F.array_position(
            F.array(*map(F.lit, CHANGE_TYPE_PRECEDENCE)), F.col(CHANGE_TYPE_COLUMN)
        )
        applicable_changes = changes.filter(
            F.col(CHANGE_TYPE_COLUMN).isin(*CHANGE_TYPE_PRECEDENCE)
        ).select(*self.columns, CHANGE_TYPE_COLUMN, precedence.alias("precedence"))
        version_columns = ["commit_version", "precedence"]
        self.warehouse.upsert_newer(
            self.table, applicable_changes, version_columns, self.slicing
        )

    def follow(self, changes: DataFrame) -> None:
        """Apply all unprocessed changes from a CDC stream."""
        run_foreach_batch(
            self.warehouse,
            changes,
            self.view,
            lambda batch_df, _batch_id: self.apply(batch_df),
        )

    def read(self) -> DataFrame:
        """Return the current rows, excluding tombstones."""
        return self.warehouse.read(self.view)
