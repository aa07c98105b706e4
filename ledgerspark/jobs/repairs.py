"""Repair source tables in place and rebuild downstream marts. Existing rows are kept until each write completes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerspark.jobs.loading import load_deliveries
from ledgerspark.operators.checks import (
    collect_distinct_dates,
    has_null,
    repeated_keys,
    require_primary_key,
)
from ledgerspark.operators.dedup import keep_any
from ledgerspark.plans import continuity, loan_checks, loans
from ledgerspark.scratch import ScratchDir
from ledgerspark.sources.deliveries import Deliveries
from ledgerspark.sources.feeds import LOAN_LAYER
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.tables import (
    ACCOUNTS,
    BALANCE_TURNOVER_MART,
    CLIENTS,
    CONTINUITY_BREAKS,
    CURRENCIES,
    DAILY_BALANCES,
    DEALS,
    HOLIDAYS,
    KEYLESS_DEALS,
    LOAN_FINDINGS,
    LOAN_HOLIDAY_MART,
    LOAN_MART_FINDINGS,
    PRODUCTS,
    REPEATED_CLIENTS,
)


def clean_clients(warehouse: Warehouse) -> None:
    """Record duplicate client versions in `audit.repeated_clients`, then keep one whole row per key."""
    with warehouse.log.run(CLIENTS.process_name) as run:
        clients = warehouse.read(CLIENTS)
        run.details.update(
            repeated_keys=warehouse.replace(
                REPEATED_CLIENTS, repeated_keys(clients, CLIENTS.key)
            )
        )
        run.rows_loaded = warehouse.replace(CLIENTS, keep_any(clients, CLIENTS.key))


def clean_deals(warehouse: Warehouse) -> None:
    """Move deals with null keys to `audit.keyless_deals`, then deduplicate the rest and verify the primary key."""
    with warehouse.log.run(DEALS.process_name) as run:
        deals = warehouse.read(DEALS)
        run.details.update(
            keyless_rows=warehouse.upsert(
                KEYLESS_DEALS, deals.filter(has_null(DEALS.key))
            )
        )
        deduplicated_deals = loans.deduplicate_deal_versions(deals)
        run.rows_loaded = warehouse.replace(
            DEALS,
            deduplicated_deals,
            verify=lambda df: require_primary_key(df, DEALS.key),
        )


def load_loan_layer(warehouse: Warehouse, deliveries: Deliveries) -> list[int]:
    """Clean deals so the upsert has a valid key, then load deals and products. Return the failed delivery numbers."""
    clean_deals(warehouse)
    return load_deliveries(warehouse, deliveries, LOAN_LAYER)


def diagnose_loan_sources(warehouse: Warehouse) -> None:
    """Write source row counts, missing dates, orphan products and key violations to `audit.loan_findings`."""
    with warehouse.log.run(LOAN_FINDINGS.process_name) as run:
        run.rows_loaded = warehouse.replace(
            LOAN_FINDINGS, loan_checks.audit_sources(*_read_loan_sources(warehouse))
        )


def audit_loan_holiday_mart(warehouse: Warehouse) -> None:
    """Record drift between the mart and its sources in `audit.loan_mart_findings`, without modifying either."""
    with warehouse.log.run(LOAN_MART_FINDINGS.process_name) as run:
        findings = loan_checks.audit_mart(
            warehouse.read(LOAN_HOLIDAY_MART), *_read_loan_sources(warehouse)
        )
        run.rows_loaded = warehouse.replace(LOAN_MART_FINDINGS, findings)


def rebuild_loan_holiday_mart(warehouse: Warehouse) -> None:
    """Overwrite the entire mart, even if the result is empty."""
    with warehouse.log.run(LOAN_HOLIDAY_MART.process_name) as run:
        run.rows_loaded = warehouse.replace(
            LOAN_HOLIDAY_MART, loans.loan_holiday_info(*_read_loan_sources(warehouse))
        )


def restore_loan_holiday_mart(
    warehouse: Warehouse, deliveries: Deliveries
) -> list[int]:
    """Audit the mart, diagnose, clean and reload its sources, then rebuild it and log its row count and start dates.

    Returns the failed delivery numbers. Every stage is idempotent, so a rerun completes an interrupted restore.
    """
    with warehouse.log.run(f"RESTORE {LOAN_HOLIDAY_MART.process_name}") as run:
        if warehouse.exists(LOAN_HOLIDAY_MART):
            audit_loan_holiday_mart(warehouse)
        diagnose_loan_sources(warehouse)
        failed_deliveries = load_loan_layer(warehouse, deliveries)
        rebuild_loan_holiday_mart(warehouse)
        mart = warehouse.read(LOAN_HOLIDAY_MART)
        run.rows_loaded = mart.count()
        start_dates = " ".join(
            map(str, collect_distinct_dates(mart, "effective_from_date"))
        )
        run.details.update(failed_deliveries=failed_deliveries, start_dates=start_dates)
    return failed_deliveries


def repair_opening_balances(warehouse: Warehouse) -> None:
    """Set opening balances to the previous closing balance and record remaining breaks in `audit.continuity_breaks`."""
    with warehouse.log.run(DAILY_BALANCES.process_name) as run, ScratchDir(
        warehouse.spark
    ) as scratch:
        account_window = continuity.build_account_window(
            warehouse.read(DAILY_BALANCES), scratch
        )
        run.rows_loaded = warehouse.replace(
            DAILY_BALANCES, continuity.fix_openings_from_closings(account_window)
        )
        # The repair does not change account keys, so the detected hot keys can be reused.
        repaired_window = continuity.build_account_window(
            warehouse.read(DAILY_BALANCES), scratch, account_window.hot
        )
        remaining_breaks = continuity.find_continuity_breaks(repaired_window)
        run.details.update(
            remaining_breaks=warehouse.replace(CONTINUITY_BREAKS, remaining_breaks)
        )


def rebuild_balance_turnover_mart(warehouse: Warehouse) -> None:
    """Overwrite the mart with the corrected opening balances report and log the number of duplicate account-days."""
    with warehouse.log.run(BALANCE_TURNOVER_MART.process_name) as run:
        report = continuity.build_corrected_openings_report(
            *map(warehouse.read, (DAILY_BALANCES, ACCOUNTS, CURRENCIES))
        )
        run.rows_loaded = warehouse.replace(BALANCE_TURNOVER_MART, report)
        duplicate_keys = repeated_keys(
            warehouse.read(BALANCE_TURNOVER_MART), BALANCE_TURNOVER_MART.key
        )
        run.details.update(repeated_account_days=duplicate_keys.count())


def _read_loan_sources(warehouse: Warehouse) -> list[DataFrame]:
    return [warehouse.read(table) for table in (DEALS, HOLIDAYS, PRODUCTS)]
