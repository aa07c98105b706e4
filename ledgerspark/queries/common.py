"""Defaults and helpers shared by the query modules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.functions.dates import Period
from ledgerspark.plans.balances import (
    compute_balance_spans,
    get_balances_as_of,
    compute_opening_balances,
    extend_to_last_snapshot,
)
from ledgerspark.plans.turnover import compute_account_turnover
from ledgerspark.schema import Table
from ledgerspark.scratch import ScratchDir, materialize
from ledgerspark.sources.data_folder import (
    read_tables,
    bootstrap_table,
    get_table_location,
)
from ledgerspark.sources.deliveries import Deliveries, open_deliveries
from ledgerspark.sources.feeds import DETAIL_LAYER
from ledgerspark.sources.warehouse import Warehouse, is_warehouse
from ledgerspark.tables import ACCOUNTS, FEED_RECORDS, POSTINGS, RATES, SNAPSHOTS

REPORTING_DATE = date(2018, 2, 1)
MONTH = Period.month_before(REPORTING_DATE)
QUARTER = Period(date(2018, 1, 1), date(2018, 3, 31))

LEDGER_TABLES = (SNAPSHOTS, POSTINGS, ACCOUNTS, RATES)
DETAIL_TABLES = tuple(feed.table for feed in DETAIL_LAYER)


def create_sandbox_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table, root: str | None = None
) -> Warehouse:
    """Create a warehouse with `tables` bootstrapped from `data_dir`. It is temporary unless `root` is given."""
    warehouse = Warehouse(spark, root or ScratchDir(spark).folder)
    for table in tables:
        bootstrap_table(warehouse, data_dir, table)
    return warehouse


def resolve_deliveries(
    spark: SparkSession, data_dir: str, deliveries_dir: str | None
) -> Deliveries:
    """Open the CSV files in `deliveries_dir` if given, otherwise the `feed_records` landing table in `data_dir`."""
    if not deliveries_dir and is_warehouse(spark, data_dir):
        raise ValueError(
            "a warehouse holds no deliveries; name their folder as deliveries_dir"
        )
    return open_deliveries(
        spark, deliveries_dir or get_table_location(data_dir, FEED_RECORDS)
    )


def read_balance_inputs(
    spark: SparkSession, data_dir: str, period: Period
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return opening balances, daily turnover and accounts from the ledger tables, without using a stored mart."""
    snapshots, postings, accounts, rates = read_tables(spark, data_dir, *LEDGER_TABLES)

    def compute_turnover(date_range: Period) -> DataFrame:
        return compute_account_turnover(
            postings.filter(date_range.holds("oper_date")),
            accounts,
            rates,
            date_range.days(),
        )

    extended_period = extend_to_last_snapshot(snapshots, period)
    opening = compute_opening_balances(snapshots, accounts, rates, extended_period.eve)
    if extended_period != period:
        lookback = Period(extended_period.first, period.eve)
        opening = materialize(
            get_balances_as_of(
                compute_balance_spans(
                    opening, compute_turnover(lookback), accounts, lookback
                ),
                period.eve,
            )
        )
    return opening, compute_turnover(period), accounts
