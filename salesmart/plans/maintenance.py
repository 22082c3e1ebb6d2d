"""Table compaction and statistics refresh, run separately to avoid delaying the main pipeline."""

from __future__ import annotations

from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.model import GOLD_PREFIX, to_ddl_schema
from salesmart.operators.changes import have_same_rows
from salesmart.operators.frames import create_literal_df, union_all
from salesmart.session import run_concurrently
from salesmart.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 256 * 2**20


def _count_differing_rows(before: DataFrame, after: DataFrame) -> int:
    """Count the rows in the symmetric difference. Rows are shuffled only if the inputs differ."""
    if have_same_rows(before, after):
        return 0
    signed_rows = union_all(
        [before.withColumn("_sign", F.lit(-1)), after.withColumn("_sign", F.lit(1))]
    )
    net_counts = signed_rows.groupBy(*after.columns).agg(
        F.sum("_sign").alias("_balance")
    )
    return net_counts.agg(F.sum(F.abs("_balance"))).first()[0]


def compact(
    warehouse: Warehouse, name: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite a table into clustered files of about ``file_bytes``, and refresh its statistics.

    Rows, table properties and comments are preserved. Returns one row of compaction metrics.
    """
    analyse_sql = f"ANALYZE TABLE {warehouse.qualified(name)} COMPUTE STATISTICS"
    warehouse.sql(f"{analyse_sql} NOSCAN")
    before = warehouse.read(name)
    files_before = len(before.inputFiles())
    files_needed = ceil(warehouse.describe(name).size_bytes / file_bytes)

    warehouse.reorganise(name, files=max(1, min(files_before, files_needed)))
    warehouse.sql(analyse_sql)

    after = warehouse.read(name)
    table_info = warehouse.describe(name)
    metrics = {
        "rows_changed": _count_differing_rows(before, after),
        "stats_rows": table_info.row_count,
        "files_before": files_before,
        "files_after": len(after.inputFiles()),
        "size_bytes": table_info.size_bytes,
    }
    schema = to_ddl_schema({"table_name": "string", **dict.fromkeys(metrics, "bigint")})
    return create_literal_df(warehouse.spark, [(name, *metrics.values())], schema)


def maintain(
    warehouse: Warehouse, prefix: str = GOLD_PREFIX, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact every table whose name starts with ``prefix``, and return metrics for each."""
    table_names = warehouse.table_names(prefix)
    if not table_names:
        raise ValueError(f"No table in {warehouse.namespace} starts with {prefix!r}")
    jobs = [partial(compact, warehouse, name, file_bytes) for name in table_names]
    return union_all(run_concurrently(warehouse.spark, jobs))
