"""Form 101 (trial balance) computation, drill-down, export and re-import of edited copies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.functions.dates import ONE_DAY, Period
from ledgerspark.jobs import daily_marts, loading, reporting
from ledgerspark.plans import balances, reconciliation, trial_balance
from ledgerspark.queries.common import (
    DETAIL_TABLES,
    LEDGER_TABLES,
    QUARTER,
    REPORTING_DATE,
    read_balance_inputs,
    resolve_deliveries,
    create_sandbox_warehouse,
)
from ledgerspark.scratch import ScratchDir, materialize
from ledgerspark.sources.csv_files import read_report_file
from ledgerspark.sources.data_folder import read_table
from ledgerspark.sources.feeds import FORM_101_FEED
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.tables import CHART, FORM_101, FORM_101_COPY


def _build_report_warehouse(
    spark: SparkSession, data_dir: str, *reporting_dates: date
) -> Warehouse:
    period = Period(
        Period.month_before(min(reporting_dates)).first, max(reporting_dates) - ONE_DAY
    )
    warehouse = create_sandbox_warehouse(spark, data_dir, *LEDGER_TABLES, CHART)
    daily_marts.ensure_opening_balances(warehouse, period)
    daily_marts.build_daily_marts(warehouse, period)
    reporting.build_form_101(warehouse, reporting_dates)
    return warehouse


def _get_export_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/exports/form_101.csv"


def form_101(
    spark: SparkSession, data_dir: str, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Build the daily marts for the month before `reporting_date`, and store the trial balance computed from them."""
    return _build_report_warehouse(spark, data_dir, reporting_date).read(FORM_101)


def form_101_quarter(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Build the trial balance for each calendar month in `period`, carrying balances forward between months."""
    return _build_report_warehouse(
        spark, data_dir, *(month.last + ONE_DAY for month in period.months())
    ).read(FORM_101)


def form_101_export(
    spark: SparkSession, data_dir: str, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Export the stored trial balance to a sorted CSV file, and return the file's contents."""
    warehouse = _build_report_warehouse(spark, data_dir, reporting_date)
    reporting.export_form_101(warehouse, _get_export_path(warehouse))
    return read_report_file(spark, _get_export_path(warehouse), FORM_101)


def form_101_round_trip(
    spark: SparkSession, data_dir: str, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Export the trial balance to CSV and re-import it into the report table's copy, like a manually edited file."""
    warehouse = _build_report_warehouse(spark, data_dir, reporting_date)
    reporting.export_form_101(warehouse, _get_export_path(warehouse))
    loading.load_file(warehouse, FORM_101_FEED, _get_export_path(warehouse))
    return warehouse.read(FORM_101_COPY)


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    reporting_date: date = REPORTING_DATE,
    deliveries_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run the month-end close from feed ingestion to trial balance export, and return the stored report."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, *DETAIL_TABLES, root=warehouse_dir
    )
    deliveries = resolve_deliveries(spark, data_dir, deliveries_dir)
    reporting.close_month(
        warehouse, deliveries, reporting_date, _get_export_path(warehouse)
    )
    return warehouse.read(FORM_101)


def _build_classified_amounts(
    spark: SparkSession, data_dir: str, reporting_date: date
) -> DataFrame:
    """Build the report input directly from the ledger, with balances for the opening and closing dates only."""
    period = Period.month_before(reporting_date)
    opening_balances, daily_turnover, accounts = read_balance_inputs(
        spark, data_dir, period
    )
    daily_turnover = materialize(daily_turnover)
    chart = read_table(spark, data_dir, CHART)
    closing_balances = balances.get_balances_as_of(
        balances.compute_balance_spans(
            opening_balances, daily_turnover, accounts, period
        ),
        period.last,
    )
    return trial_balance.compute_classified_amounts(
        accounts,
        chart,
        opening_balances.unionByName(closing_balances),
        daily_turnover,
        [period],
    )


def account_period_sheet(
    spark: SparkSession, data_dir: str, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Break down each trial balance line by account, with opening balance, turnover and closing balance."""
    return trial_balance.build_account_sheet(
        _build_classified_amounts(spark, data_dir, reporting_date)
    )


def form_101_rollup(
    spark: SparkSession, data_dir: str, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Roll up the trial balance by group, section and chapter of the chart of accounts."""
    return trial_balance.rollup(
        trial_balance.aggregate_form_101(
            _build_classified_amounts(spark, data_dir, reporting_date)
        )
    )


def form_101_reconciliation(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Reconcile each monthly line's closing balance with opening plus turnover, breaking down differences by cause."""
    opening_balances, daily_turnover, accounts = read_balance_inputs(
        spark, data_dir, period
    )
    chart = read_table(spark, data_dir, CHART)
    return reconciliation.reconcile_report_lines(
        opening_balances, materialize(daily_turnover), accounts, chart, period
    )


def form_101_import(
    spark: SparkSession, data_dir: str, deliveries_dir: str | None = None
) -> DataFrame:
    """Import manually edited report files into a copy of the report table; each accepted file overwrites it."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    loading.load_feed(
        warehouse, resolve_deliveries(spark, data_dir, deliveries_dir), FORM_101_FEED
    )
    return warehouse.read(FORM_101_COPY)


def form_101_control_totals(
    spark: SparkSession, data_dir: str, deliveries_dir: str | None = None
) -> DataFrame:
    """Find imported report lines whose totals do not match the sum of their components."""
    return trial_balance.find_total_mismatches(
        form_101_import(spark, data_dir, deliveries_dir)
    )


def form_101_edit_diff(
    spark: SparkSession, data_dir: str, deliveries_dir: str | None = None
) -> DataFrame:
    """Return a cell-level diff between the first and last accepted report files."""
    records = resolve_deliveries(spark, data_dir, deliveries_dir).records(FORM_101_FEED)
    staged = loading.StagedFeed.prepare(records, FORM_101_FEED, ScratchDir(spark))
    accepted = staged.accepted()
    first_report = staged.good_records(*accepted[:1])
    last_report = staged.good_records(*accepted[-1:])
    return trial_balance.diff_report_amounts(first_report, last_report, "first_line_id")
