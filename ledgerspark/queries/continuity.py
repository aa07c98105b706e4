"""Continuity checks, corrections and reports for the secondary system's daily balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.jobs import repairs
from ledgerspark.operators.checks import repeated_keys
from ledgerspark.operators.sequence import sort_rows
from ledgerspark.plans import continuity
from ledgerspark.queries.common import create_sandbox_warehouse
from ledgerspark.sources.data_folder import read_table, read_tables
from ledgerspark.tables import (
    ACCOUNTS,
    BALANCE_TURNOVER_MART,
    CURRENCIES,
    DAILY_BALANCES,
    SNAPSHOTS,
)

REPORT_TABLES = (DAILY_BALANCES, ACCOUNTS, CURRENCIES)


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose opening balance differs from the previous closing balance."""
    return continuity.find_continuity_breaks(
        continuity.build_account_window(read_table(spark, data_dir, DAILY_BALANCES))
    )


def corrected_opening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report balances by account and date with department and currency, using the previous closing as the opening."""
    return sort_rows(
        continuity.build_corrected_openings_report(
            *read_tables(spark, data_dir, *REPORT_TABLES)
        ),
        *DAILY_BALANCES.key,
    )


def corrected_closing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report balances by account and date with department and currency, using the next opening as the closing."""
    return sort_rows(
        continuity.build_corrected_closings_report(
            *read_tables(spark, data_dir, *REPORT_TABLES)
        ),
        *DAILY_BALANCES.key,
    )


def repair_opening_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair incorrect opening balances and return the updated daily balances table."""
    warehouse = create_sandbox_warehouse(spark, data_dir, DAILY_BALANCES)
    repairs.repair_opening_balances(warehouse)
    return warehouse.read(DAILY_BALANCES)


def balance_turnover_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the balance turnover mart with corrected opening balances."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *REPORT_TABLES)
    repairs.rebuild_balance_turnover_mart(warehouse)
    return warehouse.read(BALANCE_TURNOVER_MART)


def balance_mart_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (account, date) keys in the rebuilt mart, caused by duplicate rows or overlapping versions."""
    return repeated_keys(
        balance_turnover_mart(spark, data_dir), BALANCE_TURNOVER_MART.key
    )


def department_balance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate corrected opening and closing balances by day, department and currency."""
    return continuity.compute_department_totals(
        *read_tables(spark, data_dir, *REPORT_TABLES)
    )


def balance_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill daily closing balances over missing dates."""
    return continuity.forward_fill_balances(read_table(spark, data_dir, DAILY_BALANCES))


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger's month-end snapshots with the secondary system's closing balances for the same dates."""
    return continuity.reconcile_snapshots(
        *read_tables(spark, data_dir, SNAPSHOTS, DAILY_BALANCES)
    )
