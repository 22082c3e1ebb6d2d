"""Command-line interface, with one subcommand per ad hoc or scheduled job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart import model
from salesmart.monitoring.drift import DRIFT_THRESHOLD
from salesmart.monitoring.monitor import monitor_customer_mart, monitor_history
from salesmart.operators.frames import create_literal_df
from salesmart.operators.star import StarSchema
from salesmart.plans import governance
from salesmart.plans.backfill import backfill
from salesmart.plans.incremental import refresh_revenue_incrementally
from salesmart.plans.maintenance import maintain
from salesmart.plans.refresh import DEFAULT_STAGES, STAGES, run_refresh, run_report
from salesmart.plans.replica import sync_replica
from salesmart.plans.silver import parse_landing_records, overwrite_records
from salesmart.quality.audits import AUDITS
from salesmart.reports.stored import FILTER_COLUMNS, REPORTS, build_report
from salesmart.session import build_session
from salesmart.sources.folder import InputFolder
from salesmart.sources.landing import PARSERS, read_numbered_lines
from salesmart.sources.serving import URL_SETTING, ServingDatabase
from salesmart.sources.synthetic import SyntheticSource
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.ingest import (
    FORMATS,
    ingest_evolving_files,
    ingest_files,
    stream_to_silver,
)
from salesmart.streaming.pass_rates import monitor_pass_rates, pass_rate_table
from salesmart.streaming.replica import StreamingReplica
from salesmart.streaming.revenue_mart import stream_to_revenue_mart
from salesmart.streaming.runner import read_parquet_stream
from salesmart.streaming.store_mart import stream_to_store_mart

EXIT_QUALITY_CHECK_FAILED = 3
EVOLVING_JSON = "evolving-json"

ENTITIES = {entity.name: entity for entity in model.ENTITIES}
MARTS = {table.name: table for table in model.MARTS}
GENERATOR_OPTIONS = ("customers", "products", "stores", "orders", "seed")

CommandHandler = Callable[[SparkSession, Namespace], int | None]


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.namespace, args.location)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save_to:
        df.write.parquet(args.save_to)
    else:
        df.show(args.rows, truncate=40)


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Write synthetic raw tables for a retail chain to a new folder."""
    source = SyntheticSource(
        spark, **{name: getattr(args, name) for name in GENERATOR_OPTIONS}
    )
    for name in model.BRONZE_TABLES:
        source.read(name).write.parquet(f"{args.folder}/{name}.parquet")


def _refresh(spark: SparkSession, args: Namespace) -> int:
    """Run the batch pipeline from raw tables to published marts, or only the selected stages."""
    can_publish = bool(spark.conf.get(URL_SETTING, None))
    if "publish" in args.stage and not can_publish:
        raise SystemExit(f"Publishing needs the setting {URL_SETTING}")
    stage_enabled = {"bronze": bool(args.input), "publish": can_publish}
    stages = args.stage or [
        stage for stage in DEFAULT_STAGES if stage_enabled.get(stage, True)
    ]

    warehouse = _get_warehouse(spark, args)
    source = InputFolder(spark, args.input) if args.input else warehouse
    serving_db = ServingDatabase.from_session(spark) if can_publish else None
    result = run_refresh(source, warehouse, serving_db, stages, run_no=args.run_no)
    _write_or_show(run_report(warehouse, result), args)
    return EXIT_QUALITY_CHECK_FAILED if result.failures else 0


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh silver and the revenue mart, and list the mart's changes."""
    warehouse = _get_warehouse(spark, args)
    refresh_revenue_incrementally(
        warehouse, InputFolder(spark, args.input).since(args.since)
    )
    _write_or_show(warehouse.last_changes(model.REVENUE_MART.name), args)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill an entity's history into silver by quarter, resuming any earlier backfill."""
    entity = ENTITIES[args.entity]
    raw_df = InputFolder(spark, args.input).read(entity.bronze)
    _write_or_show(
        backfill(_get_warehouse(spark, args), entity, raw_df, args.max_loads), args
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append a folder's unprocessed files to a bronze table."""
    warehouse = _get_warehouse(spark, args)
    entity = ENTITIES[args.entity]
    if args.format == EVOLVING_JSON:
        bronze_df = ingest_evolving_files(warehouse, entity, args.folder)
    else:
        bronze_df = ingest_files(warehouse, entity, args.folder, args.format)
    _write_or_show(bronze_df.groupBy().count(), args)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert the last valid record per ID from a folder of text files into silver."""
    entity = ENTITIES[args.entity]
    records = parse_landing_records(
        read_numbered_lines(spark, args.folder), entity, args.format
    )
    overwrite_records(_get_warehouse(spark, args), entity, records, origin="landing")


def _stream_to_silver(spark: SparkSession, args: Namespace) -> None:
    """Stream new raw Parquet files into silver and show the days with pass rate alerts."""
    warehouse = _get_warehouse(spark, args)
    entity = ENTITIES[args.entity]
    raw_stream = read_parquet_stream(spark, args.folder, entity.bronze_schema)
    stream_to_silver(warehouse, entity, raw_stream)
    monitor_pass_rates(warehouse, entity, raw_stream)
    if warehouse.exists(table_name := pass_rate_table(entity).name):
        _write_or_show(warehouse.read(table_name).filter("alert"), args)


def _stream_stores(spark: SparkSession, args: Namespace) -> None:
    """Update the store mart from new Parquet files of raw orders and order lines."""
    warehouse = _get_warehouse(spark, args)
    stream_to_store_mart(
        warehouse,
        read_parquet_stream(spark, args.orders, model.ORDERS.bronze_schema),
        read_parquet_stream(spark, args.items, model.ORDER_ITEMS.bronze_schema),
        StarSchema.from_silver(warehouse).stores,
    )


def _stream_revenue(spark: SparkSession, args: Namespace) -> None:
    """Update silver and the revenue mart from new Parquet files of orders, lines and products."""
    warehouse = _get_warehouse(spark, args)
    folders = {
        model.ORDERS: args.orders,
        model.ORDER_ITEMS: args.items,
        model.PRODUCTS: args.products,
    }
    streams = {
        entity: read_parquet_stream(spark, folders[entity], entity.bronze_schema)
        for entity in folders
    }
    stream_to_revenue_mart(warehouse, streams, warehouse.read(model.CALENDAR_TABLE))


def _stream_customers(spark: SparkSession, args: Namespace) -> None:
    """Apply new Parquet files of customer changes to the customer replica."""
    warehouse = _get_warehouse(spark, args)
    replica = StreamingReplica(warehouse, model.CUSTOMERS)
    if not warehouse.exists(replica.view):
        replica.start_from(StarSchema.from_silver(warehouse).customers)
    replica.follow(
        read_parquet_stream(
            spark, args.folder, model.INPUT_SCHEMAS[model.CUSTOMER_FEED_TABLE]
        )
    )


def _sync_replica(spark: SparkSession, args: Namespace) -> None:
    """Sync a mart's replica by applying the mart's changes."""
    replica = sync_replica(_get_warehouse(spark, args), MARTS[args.mart])
    _write_or_show(replica.groupBy("synced_in").count(), args)


def _maintain(spark: SparkSession, args: Namespace) -> None:
    """Compact the gold tables and refresh their statistics."""
    _write_or_show(maintain(_get_warehouse(spark, args)), args)


def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders that no table references, for a retention job to delete."""
    warehouse = _get_warehouse(spark, args)
    table_names = warehouse.table_names()
    rows = [
        (name, folder)
        for name in table_names
        for folder in warehouse.retired_folders(name)
    ]
    _write_or_show(
        create_literal_df(spark, rows, "table_name string, folder string"), args
    )


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Record the customer mart's profile and drift metrics, and show the run history."""
    warehouse = _get_warehouse(spark, args)
    monitor_customer_mart(warehouse, args.threshold, args.run_no)
    _write_or_show(monitor_history(warehouse).orderBy("run_no", "column_name"), args)


def _govern(spark: SparkSession, args: Namespace) -> None:
    """Load the access groups if an input is given, and list tags, masks and comments."""
    warehouse = _get_warehouse(spark, args)
    if args.input:
        members = InputFolder(spark, args.input).read(model.GROUP_MEMBERS_TABLE)
        governance.store_group_members(warehouse, members)
    table_names = list(filter(warehouse.exists, governance.POLICIES))
    _write_or_show(governance.data_dictionary(warehouse, table_names), args)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Compute a report from the stored marts."""
    filters = {column: getattr(args, column) for column in FILTER_COLUMNS}
    _write_or_show(build_report(_get_warehouse(spark, args), args.name, filters), args)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Audit the stored tables to diagnose a failing data quality check."""
    raw_source = InputFolder(spark, args.input) if args.input else None
    _write_or_show(
        AUDITS[args.name](
            StarSchema.from_gold(_get_warehouse(spark, args), raw_source)
        ),
        args,
    )


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    session_options = ArgumentParser(add_help=False)
    session_options.add_argument(
        "--master", help="Spark master, unless spark-submit gives one"
    )
    session_options.add_argument(
        "--conf", action="append", type=_parse_setting, default=[], metavar="KEY=VALUE"
    )
    table_options = ArgumentParser(add_help=False, parents=[session_options])
    table_options.add_argument(
        "--namespace", required=True, help="the database that holds the tables"
    )
    table_options.add_argument(
        "--location", help="where the files of a new namespace go"
    )
    table_options.add_argument(
        "--save-to", help="write the whole result to this new Parquet folder"
    )
    table_options.add_argument(
        "--rows", type=int, default=60, help="how many rows to print otherwise"
    )

    parser = ArgumentParser(
        prog="salesmart", description="Retail analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: CommandHandler, options: ArgumentParser = table_options
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=[options], help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    generate_parser = add_command("generate", _generate, session_options)
    generate_parser.add_argument("folder")
    for name in GENERATOR_OPTIONS:
        generate_parser.add_argument(
            f"--{name}", type=int, default=getattr(SyntheticSource, name)
        )

    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument(
        "--input", help="folder of raw tables; by default the stored ones"
    )
    refresh_parser.add_argument("--stage", action="append", choices=STAGES, default=[])

    monitor_parser = add_command("monitor", _monitor)
    monitor_parser.add_argument("--threshold", type=float, default=DRIFT_THRESHOLD)
    for run_parser in (refresh_parser, monitor_parser):
        run_parser.add_argument(
            "--run-no", type=int, help="the run to retry; by default a new one"
        )

    restate_parser = add_command("restate", _restate)
    restate_parser.add_argument("--input", required=True, help="folder of raw tables")
    restate_parser.add_argument(
        "--since", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )

    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument("entity", choices=ENTITIES)
    backfill_parser.add_argument("--input", required=True, help="folder of raw tables")
    backfill_parser.add_argument(
        "--max-loads", type=int, help="stop after so many quarters"
    )

    ingest_parser = add_command("ingest", _ingest)
    ingest_parser.add_argument("entity", choices=ENTITIES)
    ingest_parser.add_argument("folder")
    ingest_parser.add_argument(
        "--format", required=True, choices=(*FORMATS, EVOLVING_JSON)
    )

    merge_parser = add_command("merge", _merge)
    merge_parser.add_argument("entity", choices=ENTITIES)
    merge_parser.add_argument("folder")
    merge_parser.add_argument("--format", required=True, choices=PARSERS)

    follow_parser = add_command("follow", _stream_to_silver)
    follow_parser.add_argument("entity", choices=ENTITIES)
    follow_parser.add_argument("folder")

    follow_revenue_parser = add_command("follow-revenue", _stream_revenue)
    follow_revenue_parser.add_argument("--products", required=True, metavar="FOLDER")
    for stream_parser in (
        follow_revenue_parser,
        add_command("follow-stores", _stream_stores),
    ):
        stream_parser.add_argument("--orders", required=True, metavar="FOLDER")
        stream_parser.add_argument("--items", required=True, metavar="FOLDER")

    audit_parser = add_command("audit", _audit)
    audit_parser.add_argument("name", choices=AUDITS)
    audit_parser.add_argument(
        "--input", help="folder of raw tables; by default the stored ones"
    )

    add_command("follow-customers", _stream_customers).add_argument("folder")
    add_command("sync", _sync_replica).add_argument("mart", choices=MARTS)
    add_command("maintain", _maintain)
    add_command("retired", _list_unused_folders)
    add_command("govern", _govern).add_argument(
        "--input", help="folder with the group_members table"
    )

    report_parser = add_command("report", _report)
    report_parser.add_argument("name", choices=REPORTS)
    for column in FILTER_COLUMNS:
        report_parser.add_argument(
            f"--{column.replace('_', '-')}", action="append", default=[]
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return its exit code, which is 3 if a data quality check failed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    # Use a Hive metastore so that tables persist after the command exits.
    spark_conf = {"spark.sql.catalogImplementation": "hive", **dict(args.conf)}
    return args.run(spark or build_session(args.master, spark_conf), args) or 0
