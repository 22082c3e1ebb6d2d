"""Monitors the validation pass rate of incoming records, per day and per rule."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import percent
from salesmart.model import INGESTED_AT_COLUMN, Entity, Table
from salesmart.operators.cleaning import violates_rule, satisfies_rules
from salesmart.quality.records import ALERT_THRESHOLD_PCT
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.runner import run_foreach_batch


def daily_pass_rates(
    raw_df: DataFrame,
    rules: Mapping[str, str],
    alert_threshold_pct: int = ALERT_THRESHOLD_PCT,
) -> DataFrame:
    """Compute the row count, violations per rule, pass rate and alert flag per ingestion date.

    Accepts batch and streaming DataFrames. There is no watermark: the state is only a few counters
    per day, so it is cheap to retain indefinitely for late data.
    """
    daily_counts = raw_df.groupBy(
        F.col(INGESTED_AT_COLUMN).cast("date").alias("ingest_date")
    ).agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(violates_rule(rule)).alias(f"bad_{name}")
            for name, rule in rules.items()
        ),
        F.count_if(satisfies_rules(rules.values())).alias("passed_rows"),
    )
    passed_rows = F.col("passed_rows")
    row_count = F.col("row_count")
    return daily_counts.withColumns(
        {
            "pass_pct": percent(passed_rows, row_count),
            "alert": passed_rows * 100 < row_count * alert_threshold_pct,
        }
    )


def pass_rate_table(entity: Entity) -> Table:
    """Return the table definition for an entity's daily pass rates."""
    return Table(f"pass_rates_{entity.name}", key=("ingest_date",))


def monitor_pass_rates(
    warehouse: Warehouse, entity: Entity, raw_stream: DataFrame
) -> None:
    """Upsert ``daily_pass_rates`` for a stream of raw records into the entity's pass rate table."""
    table = pass_rate_table(entity)
    rule_aliases = {entity.key: "id", "unit_price": "price"}
    rules = {
        rule_aliases.get(column, column): rule for column, rule in entity.rules.items()
    }

    def upsert_batch(updated_rates: DataFrame, _batch_id: int) -> None:
        warehouse.upsert_newer(table, updated_rates, version=["row_count"])

    run_foreach_batch(
        warehouse, daily_pass_rates(raw_stream, rules), table.name, upsert_batch
    )
