"""Keep a mart's replica in sync by applying the mart's row-level change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.model import Table
from salesmart.operators.changes import CHANGE_TYPE_COLUMN, compute_change_feed
from salesmart.sources.layout import DEFAULT_PARTITIONING, PREVIOUS_LOCATION_PROPERTY
from salesmart.sources.warehouse import Warehouse

SYNC_NUMBER_PROPERTY = "salesmart.sync_number"
SYNCED_TO_PROPERTY = "salesmart.synced_to"


def sync_replica(warehouse: Warehouse, mart: Table) -> DataFrame:
    """Create or incrementally update ``replica_<mart>`` and return it.

    The applied changes are saved in ``changes_<mart>``. The replica's ``synced_in`` column holds
    the number of the sync that last wrote the row. If the replica missed a mart refresh or its
    sync was interrupted, it catches up by diffing directly against the mart. Only partitions
    that contain a changed row are rewritten.
    """
    replica = Table(f"replica_{mart.name}", mart.key, mart.cluster_by)
    mart_metadata = warehouse.describe(mart.name)
    if not warehouse.exists(replica.name):
        sync_number = 1
        snapshot_df = warehouse.read(mart.name).withColumn(
            "synced_in", F.lit(sync_number)
        )
        warehouse.upsert_newer(
            replica, snapshot_df, ["synced_in"], DEFAULT_PARTITIONING
        )
    else:
        sync_state = warehouse.describe(replica.name).properties
        synced_location = sync_state.get(SYNCED_TO_PROPERTY, "")
        if synced_location == mart_metadata.location:
            return warehouse.read(replica.name)
        if synced_location == mart_metadata.properties.get(PREVIOUS_LOCATION_PROPERTY):
            change_feed = warehouse.last_changes(mart.name)
        else:
            change_feed = compute_change_feed(
                warehouse.read(replica.name), warehouse.read(mart.name), mart.key
            )
        changes_df = warehouse.replace(
            Table(f"changes_{mart.name}", (*mart.key, CHANGE_TYPE_COLUMN)), change_feed
        )
        sync_number = int(sync_state.get(SYNC_NUMBER_PROPERTY, 1)) + 1
        warehouse.apply_changes(
            replica, changes_df.withColumn("synced_in", F.lit(sync_number))
        )
    warehouse.set_properties(
        replica.name,
        {
            SYNC_NUMBER_PROPERTY: str(sync_number),
            SYNCED_TO_PROPERTY: mart_metadata.location,
        },
    )
    return warehouse.read(replica.name)
