"""Run the warehouse's jobs and reports from a shell or a scheduler.

The exit status is 1 if a file was rejected, even when the rest of the job succeeded.
"""

from __future__ import annotations

import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from ledgerspark.functions.dates import Period
from ledgerspark.jobs import daily_marts, extract, loading, repairs, reporting, scoring
from ledgerspark.queries.catalog import QUERIES, parameters, parse_parameters
from ledgerspark.session import build_session
from ledgerspark.sources.data_folder import get_table_location
from ledgerspark.sources.deliveries import Deliveries, open_deliveries
from ledgerspark.sources.feeds import DETAIL_LAYER, FEEDS
from ledgerspark.sources.jdbc import Database
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.storage import Storage
from ledgerspark.streaming import continuity, postings, records
from ledgerspark.streaming.batches import StreamSource
from ledgerspark.streaming.state import STATE_TABLES
from ledgerspark.tables import LOAN_MART_FINDINGS, TABLES

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
LOGIN_VARIABLES = {"user": "LEDGERSPARK_DB_USER", "password": "LEDGERSPARK_DB_PASSWORD"}
REPAIR_JOBS = {
    "clients": repairs.clean_clients,
    "deals": repairs.clean_deals,
    "openings": repairs.repair_opening_balances,
    "loan-mart": repairs.rebuild_loan_holiday_mart,
    "balance-mart": repairs.rebuild_balance_turnover_mart,
}
STREAMING_JOBS = {
    "turnover": postings.keep_turnover_current,
    "distinct-postings": postings.keep_postings_distinct,
    "arrivals": postings.monitor_arrivals,
    "continuity": continuity.keep_breaks_current,
}

DATE_ARGUMENT = {"type": date.fromisoformat, "help": "a day as year-month-day"}
ARGUMENTS = {
    "warehouse": {"help": "the warehouse's root folder"},
    "deliveries": {
        "help": "a folder of <delivery number>/<feed>.csv files, or a Parquet table of raw records"
    },
    "arrivals": {"help": "the folder in which Parquet files arrive"},
    "data_dir": {"help": "a warehouse, or a folder of <table>.parquet files"},
    "parameters": {
        "nargs": "*",
        "help": "such as day=2018-04-30 or period=2018-04-01..2018-06-30",
    },
    "file": {"help": "a CSV file"},
    "folder": {"help": "a folder of CSV files"},
    "file_names": {
        "nargs": "+",
        "metavar": "feed=file",
        "help": "such as rd_product=product_info.csv",
    },
    "day": DATE_ARGUMENT,
    "first": DATE_ARGUMENT,
    "last": {
        **DATE_ARGUMENT,
        "nargs": "?",
        "help": "the period's last day; the first one by default",
    },
    "reporting_date": {**DATE_ARGUMENT, "help": "the day after the month"},
    "reporting_dates": {
        **DATE_ARGUMENT,
        "nargs": "+",
        "help": "the day after each month",
    },
    "layer": {"choices": ["ledger", "loans"]},
    "feed": {"choices": FEEDS_BY_NAME},
    "target": {"choices": REPAIR_JOBS},
    "stream": {"choices": STREAMING_JOBS},
    "table": {"choices": TABLES, "metavar": "table", "help": "one of: %(choices)s"},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name that the queries command lists",
    },
    "process": {"help": "a process name such as DS.FT_BALANCE_F"},
    "statement": {"help": "Spark SQL, in which every table is a view of its name"},
    "url": {
        "help": f"a JDBC URL; the login comes from {' and '.join(LOGIN_VARIABLES.values())}"
    },
    "--adopt": {
        "help": "a folder of <table>.parquet files to start from, without copying them"
    },
    "--only": {"type": int, "nargs": "+", "help": "the delivery numbers to look at"},
    "--closed-at": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "when the marts were filled",
    },
    "--reseed": {
        "action": "store_true",
        "help": "open with the snapshot instead of the previous close's balances",
    },
    "--copy-name": {
        "help": "a table of its own to copy into, which has only the chosen columns"
    },
    "--source": {
        "help": "the table's name in the database, if it is not <layer>.<table>"
    },
    "--columns": {"nargs": "+", "help": "the columns to copy"},
    "--every": {
        "help": "keep running at this interval, such as '1 minute', instead of stopping when caught up"
    },
    "--output": {
        "help": "a new folder to write the result to as Parquet, instead of showing its first rows"
    },
}

# A command returns None, a DataFrame to display, or the numbers of the failed deliveries.
Command = Callable[[Namespace], DataFrame | list[int] | None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, arguments)
        return handler

    return register


def _warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _open_deliveries(args: Namespace) -> Deliveries:
    return open_deliveries(build_session(), args.deliveries)


def _build_period(args: Namespace) -> Period:
    return Period(args.first, args.last or args.first)


def _build_arrivals(args: Namespace) -> StreamSource:
    return StreamSource(args.arrivals, interval=args.every)


@register_command("create", "warehouse", "--adopt")
def create(args: Namespace) -> None:
    """Create the tables that don't exist yet."""
    warehouse = _warehouse(args)
    for table in TABLES.values():
        location = args.adopt and get_table_location(args.adopt, table)
        warehouse.create(
            table,
            (
                location
                if location and Storage(warehouse.spark, location).exists(location)
                else None
            ),
        )


@register_command("load", "warehouse", "layer", "deliveries")
def load(args: Namespace) -> list[int]:
    """Load a layer's feeds from the deliveries that have not been fully processed."""
    if args.layer == "loans":
        return repairs.load_loan_layer(_warehouse(args), _open_deliveries(args))
    return loading.load_deliveries(
        _warehouse(args), _open_deliveries(args), DETAIL_LAYER
    )


@register_command("load-file", "warehouse", "feed", "file")
def load_file(args: Namespace) -> None:
    """Load a single file of any feed. The feed f101 imports an edited trial balance."""
    loading.load_file(_warehouse(args), FEEDS_BY_NAME[args.feed], args.file)


@register_command("load-files", "warehouse", "folder", "file_names")
def load_files(args: Namespace) -> None:
    """Load one named file per feed from a directory, in the given order."""
    files_by_feed = dict(
        assignment.partition("=")[::2] for assignment in args.file_names
    )
    if unknown_feeds := sorted(files_by_feed.keys() - FEEDS_BY_NAME.keys()):
        raise ValueError(f"there are no feeds named: {', '.join(unknown_feeds)}")
    loading.load_files(
        _warehouse(args),
        args.folder,
        {FEEDS_BY_NAME[feed]: file for feed, file in files_by_feed.items()},
    )


@register_command("quarantine", "warehouse", "deliveries", "--only")
def quarantine(args: Namespace) -> None:
    """Validate the deliveries and store their bad records in the table bad_records."""
    loading.quarantine_bad_records(
        _warehouse(args), _open_deliveries(args), FEEDS, args.only
    )


@register_command(
    "extract", "warehouse", "table", "url", "--source", "--columns", "--copy-name"
)
def extract_table(args: Namespace) -> None:
    """Extract a table from a relational database over JDBC."""
    credentials = {
        name: os.environ[env_var]
        for name, env_var in LOGIN_VARIABLES.items()
        if env_var in os.environ
    }
    database = Database(
        args.url, credentials, names={args.table: args.source} if args.source else {}
    )
    extract.extract_table(
        _warehouse(args), database, TABLES[args.table], args.columns, args.copy_name
    )


@register_command("seed", "warehouse", "day")
def seed(args: Namespace) -> None:
    """Seed the balance mart from a day's snapshot."""
    daily_marts.seed_balances(_warehouse(args), args.day)


@register_command("turnover", "warehouse", "first", "last")
def turnover(args: Namespace) -> None:
    """Compute the turnover mart for a day or a period."""
    daily_marts.build_turnover_mart(_warehouse(args), _build_period(args).days())


@register_command("balances", "warehouse", "first", "last")
def balances(args: Namespace) -> None:
    """Compute the balance mart for a day or a period from the stored turnover and the previous day's balances."""
    if args.last:
        daily_marts.build_balance_mart(_warehouse(args), _build_period(args))
    else:
        daily_marts.build_balance_mart_for_day(_warehouse(args), args.first)


@register_command("backfill", "warehouse", "first", "last")
def backfill(args: Namespace) -> None:
    """Backfill a period's missing days in both daily marts."""
    daily_marts.backfill(_warehouse(args), _build_period(args))


@register_command("restate", "warehouse", "first", "last", "--closed-at", "--output")
def restate(args: Namespace) -> DataFrame:
    """Apply a period's late-arriving postings and list the changed balances."""
    return daily_marts.apply_late_postings(
        _warehouse(args), _build_period(args), args.closed_at
    )


@register_command("form-101", "warehouse", "reporting_dates")
def form_101(args: Namespace) -> None:
    """Compute the trial balance of one or more months from the daily marts."""
    reporting.build_form_101(_warehouse(args), args.reporting_dates)


@register_command("export", "warehouse", "file")
def export(args: Namespace) -> None:
    """Write the stored trial balance to a CSV file."""
    reporting.export_form_101(_warehouse(args), args.file)


@register_command(
    "close-month", "warehouse", "deliveries", "reporting_date", "file", "--reseed"
)
def close_month(args: Namespace) -> list[int]:
    """Load the ledger, build the daily marts, and store and export the trial balance."""
    warehouse = _warehouse(args)
    deliveries = _open_deliveries(args)
    return reporting.close_month(
        warehouse, deliveries, args.reporting_date, args.file, args.reseed
    )


@register_command("repair", "warehouse", "target")
def repair(args: Namespace) -> None:
    """Clean a source table, or rebuild a mart from its sources."""
    REPAIR_JOBS[args.target](_warehouse(args))


@register_command("audit-loans", "warehouse", "--output")
def audit_loans(args: Namespace) -> DataFrame:
    """Report the stored loan holiday mart's size and dates, and the dates and products missing from its sources."""
    warehouse = _warehouse(args)
    repairs.audit_loan_holiday_mart(warehouse)
    return warehouse.read(LOAN_MART_FINDINGS)


@register_command("restore-loans", "warehouse", "deliveries")
def restore_loans(args: Namespace) -> list[int]:
    """Diagnose, clean and reload the loan sources, and rebuild the loan holiday mart."""
    return repairs.restore_loan_holiday_mart(_warehouse(args), _open_deliveries(args))


@register_command("score-holidays", "warehouse", "day")
def score_holidays(args: Namespace) -> None:
    """Train a payment holiday propensity model on loans that start before the given day, and score the later loans."""
    scoring.score_holiday_propensity(_warehouse(args), args.day)


@register_command("stream", "warehouse", "stream", "arrivals", "--every")
def stream(args: Namespace) -> None:
    """Update a table from a stream of postings or, for continuity, a stream of daily balances."""
    STREAMING_JOBS[args.stream](
        _warehouse(args), _build_arrivals(args)
    ).awaitTermination()


@register_command(
    "stream-balances", "warehouse", "arrivals", "first", "last", "--every"
)
def stream_balances(args: Namespace) -> None:
    """Update a period's closing balances from a stream of postings."""
    postings.keep_balances_current(
        _warehouse(args), _build_arrivals(args), _build_period(args)
    ).awaitTermination()


@register_command("stream-records", "warehouse", "feed", "arrivals", "--every")
def stream_records(args: Namespace) -> None:
    """Upsert a feed's individual raw records as they arrive."""
    records.upsert_arriving_records(
        _warehouse(args), _build_arrivals(args), FEEDS_BY_NAME[args.feed]
    ).awaitTermination()


@register_command("history", "warehouse", "process", "--output")
def history(args: Namespace) -> DataFrame:
    """List a process's runs, newest first."""
    return _warehouse(args).log.history(args.process)


@register_command("unused", "warehouse")
def unused(args: Namespace) -> None:
    """Print the directories that are no longer referenced by any table."""
    warehouse = _warehouse(args)
    for table in (*TABLES.values(), *STATE_TABLES):
        for folder in warehouse.unused_folders(table):
            print(folder)


@register_command("sql", "warehouse", "statement", "--output")
def sql(args: Namespace) -> DataFrame:
    """Query the warehouse's tables and its run log, etl_log."""
    warehouse = _warehouse(args)
    warehouse.register_views(TABLES.values())
    return warehouse.spark.sql(args.statement)


@register_command("queries")
def list_queries(args: Namespace) -> None:
    """List the queries with their parameters."""
    for name, query_fn in QUERIES.items():
        print(
            name,
            *(
                f"{parameter}={default}"
                for parameter, default in parameters(query_fn).items()
            ),
        )
        print(f"    {query_fn.__doc__}")


@register_command("query", "query", "data_dir", "parameters", "--output")
def query(args: Namespace) -> DataFrame:
    """Run a report or dry-run a job against a warehouse or a directory of Parquet tables, without modifying it."""
    query_fn = QUERIES[args.query]
    query_kwargs = parse_parameters(query_fn, args.parameters)
    return query_fn(build_session(), args.data_dir, **query_kwargs)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("ledgerspark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgerspark").setLevel(logging.INFO)
    try:
        result = args.run(args)
    except (ValueError, OSError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=False)
    elif result:
        print(
            f"deliveries with a refused file: {', '.join(map(str, result))}",
            file=sys.stderr,
        )
        return 1
    return 0
