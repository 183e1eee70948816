"""Load, rebuild, watch and query a warehouse of daily county reports."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelmill.errors import PanelmillError
from panelmill.functions.dates import months_between
from panelmill.jobs import deliveries, ingest, refresh
from panelmill.jobs.strict_ingest import load_all_or_nothing
from panelmill.operators import profiling
from panelmill.operators.selection import date_bounds, head_sample, normalize_nulls
from panelmill.plans.monitoring import table_inventory
from panelmill.reports import hotspots, pages
from panelmill.reports.layers import reconcile_layers_by_month
from panelmill.schema import LAYER_TABLES, METRIC_TABLES, NATIONAL_METRICS
from panelmill.session import build_session
from panelmill.sources.database import Database, publish_table
from panelmill.sources.deliveries import watch_deliveries
from panelmill.sources.feed import Feed, add_line_numbers, read_csv
from panelmill.sources.inputs import watch_updates
from panelmill.sources.sql import run_query, read_tables
from panelmill.sources.warehouse import Warehouse
from panelmill.streaming import boards, landing, monitors, raw, spells, trends

logger = logging.getLogger(__name__)

Results = Mapping[str, DataFrame]
Command = Callable[[SparkSession, argparse.Namespace], Results | None]

SPLIT_FILES_HELP = "read each large file with many tasks; refuses a file with line breaks inside quoted cells"
# Each streaming job by name: how its folder is watched and how it is started.
STREAMS = {
    "landing": (watch_deliveries, landing.start_file_landing),
    "raw": (watch_updates, raw.start_raw_upsert),
    "alerts": (watch_updates, monitors.start_anomaly_alerts),
    "quality": (watch_updates, monitors.start_quality_windows),
    "boards": (watch_updates, boards.start_boards),
    "trends": (watch_updates, trends.start_county_trends),
    "spells": (watch_updates, spells.start_delivery_spells),
}


def load_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a bulk CSV feed and rebuild the months that it changes."""
    feed = Feed(args.feed, args.line_column, multiline=not args.split_files)
    refresh.process_feed(
        Warehouse(spark, args.warehouse), feed, on_violation=args.on_violation
    )


def load_files(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Load a folder of delivered CSV files and rebuild the months that they change."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh.process_deliveries(
        warehouse, args.folder, spark.read.parquet(args.register), args.on_violation
    )
    return {
        "rejected_files": warehouse.read(deliveries.REJECTED_FILES).orderBy("file_id")
    }


def load_updates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load typed updates from Parquet and rebuild the months that they change."""
    warehouse = Warehouse(spark, args.warehouse)
    updates = spark.read.parquet(args.updates)
    if args.all_or_nothing:
        with warehouse.one_release():
            refresh.rebuild_months(
                warehouse, load_all_or_nothing(warehouse, updates), args.on_violation
            )
    else:
        ingest.require_rows(
            refresh.process_updates(warehouse, updates, args.on_violation)
        )


def rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild staging and the metric tables for a month or a range of months; by default, those that are stale."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.first:
        refresh.rebuild_months(
            warehouse,
            months_between(args.first, args.last or args.first),
            args.on_violation,
        )
    else:
        refresh.rebuild_stale_months(warehouse, args.on_violation)


def catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Work off the refresh requests that are still open."""
    refresh.process_refresh_requests(
        Warehouse(spark, args.warehouse),
        spark.read.parquet(args.requests),
        args.max_runs,
    )


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    read, start = STREAMS[args.job]
    start(
        read(spark, args.folder), Warehouse(spark, args.warehouse), args.interval
    ).awaitTermination()


def status(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Show the size and freshness of each layer, and whether each month's layers agree."""
    warehouse = Warehouse(spark, args.warehouse)
    return {
        "tables": table_inventory(
            {table: warehouse.read(table) for table in LAYER_TABLES}
        ),
        "months": reconcile_layers_by_month(warehouse).orderBy("month_start"),
    }


def report(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Show the panels of a dashboard page."""
    warehouse = Warehouse(spark, args.warehouse)
    first, last = date_bounds(warehouse.read(NATIONAL_METRICS), "metric_date").first()
    if first is None:
        raise PanelmillError(f"{args.warehouse} holds no metrics yet")
    start, end = args.start or first, args.end or last
    match args.page:
        case "overview":
            return pages.build_overview_page(warehouse, start, end)
        case "national":
            return pages.build_national_page(warehouse, start, end)
        case "states":
            return pages.build_state_page(warehouse, start, end, args.state)
        case _:
            return pages.build_hotspot_page(warehouse, args.trend, args.length)


def sql(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Run SQL over the stored tables, or over a range of their dates."""
    tables = read_tables(
        Warehouse(spark, args.warehouse), first=args.start, last=args.end
    )
    return {"result": run_query(spark, tables, args.text, dict(args.param))}


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the three metric tables to a relational database under their own names, or upsert one month of them."""
    warehouse = Warehouse(spark, args.warehouse)
    months = args.month and [args.month]
    for table in METRIC_TABLES:
        publish_table(
            warehouse.read(table, months),
            Database(args.url),
            table.name,
            key=table.key if months else (),
        )


def profile(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Profile the columns of any CSV file, and test or search for its keys."""
    records = read_csv(spark, args.csv, multiline=not args.split_files)
    if args.head:
        records = head_sample(
            add_line_numbers(records, records.columns), "_line_no", args.head
        ).drop("_line_no")
    rows = normalize_nulls(records)
    keys = (
        profiling.profile_keys(rows, args.key)
        if args.key
        else profiling.find_minimal_keys(rows)
    )
    return {"columns": profiling.profile_columns(rows), "keys": keys}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelmill", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit sets"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=100,
        metavar="ROWS",
        help="rows to print of each result",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="instead write each result, whole, as a new Parquet table",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Command, warehouse: bool = True, writes: bool = False
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        if warehouse:
            command.add_argument("warehouse", help="root folder of the tables")
        if writes:
            command.add_argument(
                "--on-violation", choices=["quarantine", "fail"], default="quarantine"
            )
        return command

    command = add(load_feed, writes=True)
    command.add_argument("feed", help="CSV file, or folder of CSV parts")
    command.add_argument(
        "--line-column", help="column in which the export numbers its own records"
    )
    command.add_argument("--split-files", action="store_true", help=SPLIT_FILES_HELP)

    command = add(load_files, writes=True)
    command.add_argument("folder", help="folder of files named <file_id>.csv")
    command.add_argument(
        "register", help="Parquet table of file_id, file_name and received_at"
    )

    command = add(load_updates, writes=True)
    command.add_argument("updates", help="Parquet table of updates")
    command.add_argument(
        "--all-or-nothing",
        action="store_true",
        help="one bad row rolls back its whole load",
    )

    command = add(rebuild, writes=True)
    command.add_argument(
        "first", nargs="?", type=date.fromisoformat, help="any day of the first month"
    )
    command.add_argument(
        "last", nargs="?", type=date.fromisoformat, help="any day of the last month"
    )

    command = add(catch_up)
    command.add_argument("requests", help="Parquet table of run_id and execution_date")
    command.add_argument("--max-runs", type=int)

    command = add(watch)
    command.add_argument("job", choices=STREAMS)
    command.add_argument("folder")
    command.add_argument(
        "--interval",
        help="such as '5 minutes'; by default the job ends when it has caught up",
    )

    add(status)

    command = add(report)
    command.add_argument("page", choices=["overview", "national", "states", "hotspots"])
    command.add_argument("--start", type=date.fromisoformat)
    command.add_argument("--end", type=date.fromisoformat)
    command.add_argument(
        "--state",
        action="append",
        default=[],
        help="a state to compare; may be repeated",
    )
    command.add_argument("--trend", default="All")
    command.add_argument("--length", type=int, default=hotspots.DEFAULT_LIST_LENGTH)

    command = add(sql)
    command.add_argument("text")
    command.add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    command.add_argument(
        "--start",
        type=date.fromisoformat,
        default=date.min,
        help="read no earlier date",
    )
    command.add_argument(
        "--end", type=date.fromisoformat, default=date.max, help="read no later date"
    )

    command = add(export)
    command.add_argument(
        "url",
        help="JDBC address; the database's JDBC jar must be on Spark's class path",
    )
    command.add_argument(
        "--month", type=date.fromisoformat, help="any day of the one month to upsert"
    )

    command = add(profile, warehouse=False)
    command.add_argument("csv")
    command.add_argument(
        "--head", type=int, metavar="LINES", help="profile only the first lines"
    )
    command.add_argument(
        "--key",
        nargs="+",
        action="append",
        metavar="COLUMN",
        help="a candidate; may be repeated",
    )
    command.add_argument("--split-files", action="store_true", help=SPLIT_FILES_HELP)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status, which is 1 if a job refused its input."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelmill").setLevel(logging.INFO)
    try:
        results = args.run(build_session(args.master), args)
    except PanelmillError as error:
        logger.error("%s", error)
        return 1
    for title, rows in (results or {}).items():
        if args.output:
            rows.write.parquet(f"{args.output}/{title}")
        else:
            print(title)
            rows.show(args.show, truncate=False)
    return 0
