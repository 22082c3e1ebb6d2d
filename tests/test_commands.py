"""Tests for the ingestion subcommands. Batch job subcommands are covered in ``test_refresh``."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

from salesmart import model
from salesmart.operators.star import StarSchema
from salesmart.plans.silver import refresh_silver
from salesmart.session import CHECKPOINT_SETTING
from salesmart.sources.replay import write_parquet_files
from tests.support import assert_same_rows, rows_of, run_reference_sql


def test_merge_keeps_last_valid_record_across_files_and_splits(
    command, warehouse, configure, tmp_path
):
    def write_json_lines(file_name, *records):
        defaults = {"order_date": "2025-02-01", "status": "completed"}
        (landing_dir / file_name).write_text(
            "\n".join(json.dumps(defaults | record) for record in records)
        )

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    write_json_lines(
        "a.json", *({"order_id": n % 2, "store_id": n} for n in range(500))
    )
    write_json_lines(
        "b.json", {"order_id": 0, "store_id": -1}, {"order_id": 1, "status": "unpaid"}
    )
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    command("merge", "orders", landing_dir, "--format", "json")
    merged_df = warehouse.read("silver_orders").select(
        "order_id", "store_id", "_source"
    )
    assert rows_of(merged_df) == [(0, -1, "landing"), (1, 499, "landing")]
    assert rows_of(command("ingest", "orders", landing_dir, "--format", "json")) == [
        (502,)
    ]


def test_follow_commands_process_all_available_files(
    command, awkward, warehouse, tmp_path
):
    table_names = (
        model.ORDERS.bronze,
        model.ORDER_ITEMS.bronze,
        model.CUSTOMER_FEED_TABLE,
    )
    orders_dir, items_dir, changes_dir = (tmp_path / name for name in table_names)
    for name in table_names:
        write_parquet_files(awkward.read(name), str(tmp_path / name))
    refresh_silver(warehouse, awkward, [model.STORES, model.CUSTOMERS])

    assert not command("follow", "order_items", items_dir).isEmpty()
    command("follow-stores", "--orders", orders_dir, "--items", items_dir)
    command("follow-customers", changes_dir)
    results = {
        "silver_order_items": StarSchema.from_silver(warehouse).items,
        "gold_store_kpis": warehouse.read("gold_store_kpis"),
        "stream_customer_replica": warehouse.read("replica_customers"),
    }
    for name, df in results.items():
        assert_same_rows(df, run_reference_sql(awkward.path, name))


def test_backfill_resumes_in_new_process_with_hive_metastore(awkward, tmp_path):
    def run_backfill(*options):
        cli_args = [
            "backfill",
            "orders",
            "--input",
            awkward.path,
            "--namespace",
            "shop",
            *options,
        ]
        session_args = [
            "--master",
            "local[2]",
            "--conf",
            "spark.sql.shuffle.partitions=2",
        ]
        checkpoint_args = ["--conf", f"{CHECKPOINT_SETTING}={tmp_path / 'shared'}"]
        subprocess.run(
            [
                sys.executable,
                "-m",
                "salesmart",
                *cli_args,
                *session_args,
                *checkpoint_args,
            ],
            cwd=tmp_path,
            env={**os.environ, "PYTHONPATH": str(Path(model.__file__).parents[1])},
            check=True,
            timeout=600,
        )

    run_backfill("--max-loads", "2")
    run_backfill("--save-to", "ledger")
    ledger = pq.read_table(tmp_path / "ledger")
    assert_same_rows(
        ledger, run_reference_sql(awkward.path, "order_backfill_by_quarter")
    )
