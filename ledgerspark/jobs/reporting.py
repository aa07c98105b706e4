"""Build and export Form 101, and run the month-end close that produces it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from ledgerspark.functions.dates import Period
from ledgerspark.jobs.daily_marts import (
    build_daily_marts,
    ensure_opening_balances,
    read_turnover,
    seed_balances,
)
from ledgerspark.jobs.loading import load_deliveries
from ledgerspark.plans.trial_balance import (
    compute_classified_amounts,
    aggregate_form_101,
)
from ledgerspark.sources.csv_files import write_report_file
from ledgerspark.sources.deliveries import Deliveries
from ledgerspark.sources.feeds import DETAIL_LAYER
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.tables import ACCOUNTS, BALANCE_MART, CHART, FORM_101

EXPORT_SORT_COLUMNS = ("ledger_account", "characteristic", "from_date", "chapter")


def build_form_101(warehouse: Warehouse, reporting_dates: Sequence[date]) -> None:
    """Compute the report for the month before each date from the stored marts, and overwrite only those months."""
    periods = [
        Period.month_before(reporting_date) for reporting_date in reporting_dates
    ]
    with warehouse.log.run(
        FORM_101.process_name, periods=" ".join(map(str, periods))
    ) as run:
        balance_days = {day for period in periods for day in (period.eve, period.last)}
        warehouse.require_days(BALANCE_MART, balance_days)
        balances = warehouse.read(BALANCE_MART, balance_days)
        turnover = read_turnover(
            warehouse, [day for period in periods for day in period.days()]
        )
        accounts = warehouse.read(ACCOUNTS)
        chart = warehouse.read(CHART)
        report = aggregate_form_101(
            compute_classified_amounts(accounts, chart, balances, turnover, periods)
        )
        run.rows_loaded = warehouse.replace_days(
            FORM_101, report, [period.first for period in periods]
        )


def export_form_101(warehouse: Warehouse, output_path: str) -> None:
    """Write the stored report to a single CSV file, sorted by ledger account and characteristic."""
    with warehouse.log.run(f"EXPORT {FORM_101.process_name}", file=output_path) as run:
        report = warehouse.read(FORM_101)
        write_report_file(report, output_path, EXPORT_SORT_COLUMNS)
        run.rows_loaded = report.count()


def close_month(
    warehouse: Warehouse,
    deliveries: Deliveries,
    reporting_date: date,
    output_path: str,
    reseed: bool = False,
) -> list[int]:
    """Load deliveries, build both daily marts, then build and export the report. Return the failed delivery numbers.

    Opening balances come from the previous close when available; see `ensure_opening_balances`. With `reseed`, they
    are overwritten with the snapshot from the day before the period starts.

    Completed loads are skipped and every later stage overwrites its output, so a rerun completes an interrupted close.
    """
    period = Period.month_before(reporting_date)
    with warehouse.log.run("MONTH-END CLOSE", period=period) as run:
        failed_deliveries = load_deliveries(warehouse, deliveries, DETAIL_LAYER)
        run.details.update(failed_deliveries=failed_deliveries)
        if reseed:
            seed_balances(warehouse, period.eve)
        else:
            ensure_opening_balances(warehouse, period)
        build_daily_marts(warehouse, period)
        build_form_101(warehouse, [reporting_date])
        export_form_101(warehouse, output_path)
        run.rows_loaded = warehouse.read(FORM_101, [period.first]).count()
    return failed_deliveries
