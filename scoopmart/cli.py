"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from scoopmart import schemas, spanish
from scoopmart.plans import (
    cleaning,
    dashboard,
    database_sync,
    exporting,
    forecasting,
    incremental,
    loading,
    maintenance,
    publishing,
    refresh,
    searching,
)
from scoopmart.plans.warehouse import Warehouse, list_datasets
from scoopmart.queries import all_queries
from scoopmart.session import RULES_SETTING, build_session, get_session_rules
from scoopmart.sources.csv_files import CsvLayout
from scoopmart.sources.database import Database
from scoopmart.sources.datasets import Between, IncompleteDatasetError
from scoopmart.sources.keyed_table import IDS_PER_BLOCK
from scoopmart.sources.tables import ShopTables
from scoopmart.streaming.csv_lines import CsvLineIngest
from scoopmart.streaming.feed import EnrichedTickets, WeekIndicators
from scoopmart.streaming.landing import read_folder_stream
from scoopmart.streaming.tickets import CustomerSummary, HourlySales, ProductDemand

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

# Job name -> (job class, streaming input tables, static lookup tables).
_STREAMING_JOBS = {
    "csv-lines": (CsvLineIngest, [schemas.CSV_RECORDS], []),
    "enriched-tickets": (
        EnrichedTickets,
        [schemas.TICKET_FEED],
        [schemas.CUSTOMERS, schemas.DAILY_CONTEXT],
    ),
    "week-indicators": (WeekIndicators, [schemas.TICKET_FEED], []),
    "hourly-sales": (HourlySales, [schemas.TICKETS], []),
    "customer-summary": (CustomerSummary, [schemas.TICKETS], []),
    "product-demand": (ProductDemand, [schemas.TICKETS, schemas.TICKET_LINES], []),
}


def _create_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.ids_per_block)


def _create_database(spark: SparkSession, args: Arguments) -> Database:
    return Database(spark, **_read_settings(args.database))


def _read_settings(path: str) -> dict[str, Any]:
    return json.loads(Path(path).read_text("utf-8"))


def _parse_assignments(assignments: Sequence[str]) -> dict[str, str]:
    return dict(assignment.split("=", 1) for assignment in assignments)


def _get_incremental_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    warehouse = _create_warehouse(spark, args)
    if args.start_from:
        tables = ShopTables(spark, args.start_from).source_tables()
        maintenance.init_ledgers(warehouse, tables, args.rules)
    return warehouse


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate CSV records and load them into the six source tables."""
    target = ShopTables(spark, args.target)
    if args.names == "spanish":
        return loading.load_csv_folder(args.staged, target, spanish.CSV_LAYOUT)
    if args.names or args.csv_files:
        layout = CsvLayout(**_read_settings(args.names)) if args.names else CsvLayout()
        return loading.load_csv_folder(args.staged, target, layout)
    return loading.load_source_tables(
        ShopTables(spark, args.staged).staged_lines(), target
    )


def _clean(spark: SparkSession, args: Arguments) -> DataFrame:
    """Deduplicate sales, normalize spellings and write the cleaned source tables."""
    source = ShopTables(spark, args.source)
    return cleaning.clean_source_tables(source, ShopTables(spark, args.target))


def _export_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export the six source tables as CSV."""
    return exporting.export_source_tables(
        ShopTables(spark, args.source), args.target, args.batches
    )


def _reload_database(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clear the six database tables and reload them from the source tables."""
    source = ShopTables(spark, args.source)
    return database_sync.reload_database_tables(
        source, _create_database(spark, args), args.refused
    )


def _extract_database(spark: SparkSession, args: Arguments) -> DataFrame:
    """Extract the six source tables from a database."""
    target = ShopTables(spark, args.target)
    return database_sync.extract_database_tables(_create_database(spark, args), target)


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild all silver and gold datasets."""
    source = ShopTables(spark, args.source)
    return refresh.refresh_analytics(source, _create_warehouse(spark, args), args.rules)


def _forecast(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build and write the forecast and production plan from the stored KPIs."""
    top_df = forecasting.forecast_and_plan(_create_warehouse(spark, args), args.rules)
    if top_df.isEmpty():
        raise SystemExit("no production plan was made")
    return top_df


def _run(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run the refresh and forecast, resuming where the previous run stopped."""
    source = ShopTables(spark, args.source)
    return refresh.refresh_and_forecast(
        source, _create_warehouse(spark, args), args.rules, args.stop_after
    )


def _dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the data for every dashboard card using the given filters."""
    filters = dashboard.Filters(args.year, args.segment, args.shift, args.week)
    return dashboard.refresh_dashboard(
        _create_warehouse(spark, args), args.target, filters
    )


def _chart(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show one dashboard chart from its stored dataset."""
    return dashboard.serve_chart(_create_warehouse(spark, args), args.name, args.choice)


def _search(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the stored sales that match all conditions."""
    conditions = {
        column: (
            Between(*(bound or None for bound in text.split("..", 1)))
            if ".." in text
            else text
        )
        for column, text in _parse_assignments(args.conditions).items()
    }
    return searching.search_sales(
        _create_warehouse(spark, args), conditions, args.columns.split(",")
    )


def _export_documents(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export all stored datasets as JSON Lines."""
    return exporting.export_documents(
        _create_warehouse(spark, args).read_all(), args.target
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish all stored datasets to an external store through a Spark connector."""
    exporting.publish_datasets(
        _create_warehouse(spark, args), args.connector, _parse_assignments(args.option)
    )


def _publish_collections(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export all stored datasets as JSON Lines using the names the dashboard expects."""
    mapping = (
        publishing.NameMapping(**_read_settings(args.names))
        if args.names
        else spanish.DASHBOARD_NAMING
    )
    return publishing.publish_collections(
        _create_warehouse(spark, args), args.target, mapping
    )


def _apply_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge point-of-sale messages into the stored tickets and all silver and gold datasets."""
    feed_df = spark.read.schema(schemas.TICKET_FEED.schema).parquet(args.feed)
    changes = incremental.apply_feed(
        _get_incremental_warehouse(spark, args), feed_df, args.rules
    )
    return changes.periods().orderBy("period")


def _append_branch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add another branch's staged customers, tickets and lines to all silver and gold datasets."""
    warehouse = _get_incremental_warehouse(spark, args)
    incremental.append_branch(
        warehouse, ShopTables(spark, args.staged).csv_records, args.rules
    )
    return warehouse.audit(list_datasets("silver", "gold"))


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job on Parquet files arriving in LANDING/<table>."""
    job_class, stream_tables, lookup_tables = _STREAMING_JOBS[args.job]
    if lookup_tables and not args.source:
        raise SystemExit(f"{args.job} needs --source")
    inputs = [
        read_folder_stream(spark, f"{args.landing}/{t.name}", t.schema)
        for t in stream_tables
    ]
    inputs += [ShopTables(spark, args.source).read(table) for table in lookup_tables]
    job = job_class(spark, args.target, args.rules, args.ids_per_block)
    job.start(*inputs, every=args.every).awaitTermination()
    return job.read()


def _query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Show the result of a named query, or write it to a new Parquet directory."""
    query = all_queries()[args.name]
    filters = _parse_assignments(args.filter)
    parameters = inspect.signature(query).parameters.values()
    if unknown := filters.keys() - {
        p.name for p in parameters if isinstance(p.default, str)
    }:
        raise ValueError(f"{args.name} has no filter {sorted(unknown)}")
    result_df = query(spark, args.source, **filters)
    if not args.output:
        return result_df
    result_df.write.parquet(args.output)
    return None


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``command`` to its handler."""
    parser = argparse.ArgumentParser(
        "scoopmart", description="Retail analytics jobs on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--rules",
        dest="rules_json",
        metavar="FILE",
        type=lambda path: Path(path).read_text("utf-8"),
        help="a JSON file with the business rules in which the jobs differ from the defaults",
    )
    parser.add_argument(
        "--ids-per-block",
        type=int,
        default=IDS_PER_BLOCK,
        help="partition size of updated tables",
    )
    parser.add_argument(
        "--show", type=int, default=40, help="how many rows of a result to print"
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(command)
        subparser = subcommands.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional, metavar=positional.upper())
        return subparser

    load = add_command("load", _load, "staged", "target")
    load.add_argument(
        "--csv-files",
        action="store_true",
        help="STAGED holds a folder of CSV files per table",
    )
    load.add_argument(
        "--names",
        help="STAGED holds CSV files under other names: 'spanish', or a JSON file",
    )
    add_command("clean", _clean, "source", "target")
    add_command("export-csv", _export_csv, "source", "target").add_argument(
        "--batches",
        type=int,
        default=2,
        help="in how many parts tickets and lines are written",
    )
    add_command("reload-database", _reload_database, "source", "database", "refused")
    add_command("extract-database", _extract_database, "database", "target")
    add_command("refresh", _refresh, "source", "warehouse")
    add_command("forecast", _forecast, "warehouse")
    add_command("run", _run, "source", "warehouse").add_argument(
        "--stop-after", choices=list_datasets("silver", "gold"), metavar="DATASET"
    )
    dashboard_parser = add_command("dashboard", _dashboard, "warehouse", "target")
    for f in fields(dashboard.Filters):
        dashboard_parser.add_argument(
            f"--{f.name}", default=f.default, help="default: %(default)s"
        )
    chart = add_command("chart", _chart, "warehouse")
    chart.add_argument(
        "name", choices=dashboard.CHARTS, metavar="NAME", help="%(choices)s"
    )
    chart.add_argument(
        "choice", nargs="?", help="its week, year, segment or shift; default: all"
    )
    search = add_command("search", _search, "warehouse")
    search.add_argument(
        "conditions", nargs="*", help="COLUMN=VALUE or COLUMN=[FROM]..[BELOW]"
    )
    search.add_argument("--columns", default="*", help="separated by commas")
    add_command("export-documents", _export_documents, "warehouse", "target")
    add_command(
        "publish-collections", _publish_collections, "warehouse", "target"
    ).add_argument(
        "--names",
        metavar="FILE",
        help="a JSON file with other names than the Spanish ones",
    )
    add_command("publish", _publish, "warehouse", "connector").add_argument(
        "--option", action="append", required=True, metavar="KEY=VALUE"
    )
    for incremental_parser in (
        add_command("apply-feed", _apply_feed, "warehouse", "feed"),
        add_command("append-branch", _append_branch, "warehouse", "staged"),
    ):
        incremental_parser.add_argument(
            "--start-from",
            metavar="SOURCE",
            help="the last refresh's tables; needed once after it",
        )

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument("landing", metavar="LANDING")
    stream.add_argument("target", metavar="TARGET")
    stream.add_argument(
        "--source", help="the source tables, for jobs that look rows up"
    )
    stream.add_argument(
        "--every", help="keep running, with a batch per interval such as '1 minute'"
    )

    queries = all_queries()
    query_help = "\n".join(
        f"{name}: {inspect.getdoc(query)}" for name, query in queries.items()
    )
    query = add_command("query", _query)
    query.add_argument(
        "name", choices=queries, metavar="NAME", help=query_help.replace("%", "%%")
    )
    query.add_argument("source", metavar="SOURCE")
    query.add_argument("--filter", action="append", default=[], metavar="KEY=VALUE")
    query.add_argument("--output", help="a folder that does not exist yet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and print its report."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scoopmart").setLevel(logging.INFO)
    spark = build_session(args.master)
    original_rules = spark.conf.get(RULES_SETTING, "{}")
    spark.conf.set(RULES_SETTING, args.rules_json or original_rules)
    try:
        args.rules = get_session_rules(spark)
        report_df = args.command(spark, args)
    except (IncompleteDatasetError, FileExistsError, ValueError) as exc:
        raise SystemExit(f"scoopmart: {exc}") from exc
    finally:
        spark.conf.set(RULES_SETTING, original_rules)
    if report_df is not None:
        report_df.show(args.show, truncate=False)
    return 0
