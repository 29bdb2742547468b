"""Build, update, check and report on a marketing warehouse."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from visitmart.catalog import QUERIES
from visitmart.plans import builds, incremental, maintenance, reports
from visitmart.quality.constraints import is_clean, summarize_violations
from visitmart.quality.enforcement import enforce_constraints
from visitmart.schema import ENTITY_TABLES, STAR_TABLES, TABLES
from visitmart.session import get_session
from visitmart.sources.catalog import publish_views
from visitmart.sources.inputs import read_source
from visitmart.sources.scratch import materialize, scratch_scope
from visitmart.sources.warehouse import Warehouse
from visitmart.streaming import consumers, loads, runner
from visitmart.streaming import reports as live_reports

# Each stream, and the warehouse tables that it looks visits up in.
_STREAMS = {
    "web_activity": (loads.stream_web_activity,),
    "new_devices": (loads.stream_new_devices, "devices"),
    "monthly_visits": (live_reports.stream_monthly_visits,),
    "device_brands": (live_reports.stream_device_brands, "devices"),
    "hourly_traffic": (live_reports.stream_hourly_traffic,),
    "sessions": (consumers.stream_sessions,),
    "consumer_state": (consumers.stream_consumer_state,),
}


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.out:
        rows.write.option("header", True).save(options.out, format=options.out_format)
    else:
        rows.show(options.show, truncate=False)


def _build(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Load a flat source into staging, the entities and the star."""
    job = builds.strict_warehouse_build if options.strict else builds.build_warehouse
    source = read_source(spark, options.source, options.format)
    outcome = job(source, Warehouse(spark, options.warehouse), options.run_id)
    _write_or_show(outcome.orderBy("table_name"), options)
    return not options.strict or is_clean(outcome)


def _append(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Add a new feed to the stored entities."""
    feed = read_source(spark, options.source, options.format)
    warehouse = Warehouse(spark, options.warehouse)
    job = maintenance.append_fact_rows if options.star else incremental.append_feed
    job(feed, warehouse, options.load_id)
    counts = warehouse.row_counts(list(TABLES if options.star else ENTITY_TABLES))
    _write_or_show(counts.orderBy("table_name"), options)
    return True


def _star(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Rebuild the dimensions and the fact from the stored entities."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.maintained:
        maintenance.build_maintained_star(warehouse)
    else:
        builds.build_star_schema(
            {name: warehouse.read(name) for name in ENTITY_TABLES}, warehouse
        )
    _write_or_show(
        warehouse.row_counts(list(STAR_TABLES)).orderBy("table_name"), options
    )
    return True


def _erase(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Erase the consumers who opted out from staging, the entities and a maintained star."""
    warehouse = Warehouse(spark, options.warehouse)
    maintenance.erase_consumers(
        maintenance.opted_out(warehouse.read("web_activity")), warehouse
    )
    _write_or_show(warehouse.row_counts(list(TABLES)).orderBy("table_name"), options)
    return True


def _enforce(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Copy the entities to another warehouse, setting aside the rows that break a constraint."""
    source = Warehouse(spark, options.warehouse)
    target = Warehouse(spark, options.target)
    outcomes = enforce_constraints(
        {name: source.read(name) for name in ENTITY_TABLES}, target
    )
    _write_or_show(outcomes.orderBy("table_name", "outcome"), options)
    return True


def _publish(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Make the current tables readable by name in a schema of Spark's catalog."""
    warehouse = Warehouse(spark, options.warehouse)
    stored = [name for name in builds.ALL_LAYERS if name in warehouse.tables()]
    publish_views(warehouse, options.schema, stored)
    return True


def _report(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Produce the five standing reports."""
    warehouse = Warehouse(spark, options.warehouse)
    rows = reports.build_all_reports(*map(warehouse.read, reports.REPORT_INPUTS))
    _write_or_show(rows.orderBy("report", "position", "label"), options)
    return True


def _check(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Count broken keys and over-long text; exit with 1 if there are any."""
    warehouse = Warehouse(spark, options.warehouse)
    findings = materialize(
        summarize_violations({name: warehouse.read(name) for name in TABLES})
    )
    _write_or_show(findings.orderBy("table_name"), options)
    return is_clean(findings)


def _sql(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a Spark SQL statement over the warehouse's tables."""
    Warehouse(spark, options.warehouse).register_views()
    _write_or_show(spark.sql(options.statement), options)
    return True


def _stream(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Keep tables current from a folder of arriving deliveries."""
    warehouse = Warehouse(spark, options.warehouse)
    deliveries = runner.read_delivery_stream(spark, options.deliveries)
    running = []
    for job, *lookups in map(_STREAMS.get, options.names):
        running += job(
            deliveries, *map(warehouse.read, lookups), warehouse, options.every
        )
    runner.await_queries(running)
    return True


def _superseded(spark: SparkSession, options: argparse.Namespace) -> bool:
    """List the data folders that no published table uses any more."""
    for folder in Warehouse(spark, options.warehouse).superseded_folders():
        print(folder)
    return True


def _query(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a ready-made query on a data folder."""
    _write_or_show(QUERIES[options.name](spark, options.data_dir), options)
    return True


def _create_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--out", help="write the whole result to this new folder")
    output.add_argument(
        "--out-format", default="parquet", help="parquet, csv, json or orc"
    )
    output.add_argument(
        "--show", type=int, default=100, help="rows to print without --out"
    )
    loading = argparse.ArgumentParser(add_help=False)
    loading.add_argument("source", help="files, or a catalog table with --format table")
    loading.add_argument("warehouse")
    loading.add_argument(
        "--format", default="parquet", help="parquet, csv, json, orc or table"
    )

    parser = argparse.ArgumentParser(prog="visitmart", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    build = command(_build, loading, output)
    build.add_argument("--run-id", help="name the run, so that it can be resumed")
    build.add_argument(
        "--strict", action="store_true", help="publish only if all checks pass"
    )
    append = command(_append, loading, output)
    append.add_argument(
        "--load-id", required=True, help="names the feed; a repeat does nothing"
    )
    append.add_argument(
        "--star", action="store_true", help="extend a maintained star as well"
    )
    star = command(_star, output)
    star.add_argument("warehouse")
    star.add_argument(
        "--maintained", action="store_true", help="allow append --star and erase"
    )
    command(_erase, output).add_argument("warehouse")
    enforce = command(_enforce, output)
    enforce.add_argument("warehouse")
    enforce.add_argument("target")
    publish = command(_publish)
    publish.add_argument("warehouse")
    publish.add_argument("schema")
    command(_report, output).add_argument("warehouse")
    command(_check, output).add_argument("warehouse")
    sql = command(_sql, output)
    sql.add_argument("warehouse")
    sql.add_argument("statement")
    stream = command(_stream)
    stream.add_argument("deliveries")
    stream.add_argument("warehouse")
    stream.add_argument("names", nargs="+", choices=_STREAMS)
    stream.add_argument(
        "--every", help='keep running at an interval such as "1 minute"'
    )
    command(_superseded).add_argument("warehouse")
    query = command(_query, output)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    options = _create_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:26}{query.__doc__}")
        return 0
    with scratch_scope():
        return 0 if options.run(spark or get_session(), options) else 1
