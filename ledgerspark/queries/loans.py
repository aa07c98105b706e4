"""Loan holiday mart queries, source data quality checks and exposure reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.functions.dates import Period
from ledgerspark.jobs import repairs
from ledgerspark.operators.sequence import sort_rows
from ledgerspark.plans import loan_checks, loans
from ledgerspark.queries.common import (
    MONTH,
    QUARTER,
    resolve_deliveries,
    create_sandbox_warehouse,
)
from ledgerspark.sources.data_folder import read_table, read_tables
from ledgerspark.tables import CLIENTS, DEALS, HOLIDAYS, LOAN_HOLIDAY_MART, PRODUCTS

LOAN_TABLES = (DEALS, HOLIDAYS, PRODUCTS)
FIVE_QUARTERS = Period(date(2017, 1, 1), QUARTER.last)


def deal_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored deals, keeping the first row of each version so that a primary key can be enforced."""
    warehouse = create_sandbox_warehouse(spark, data_dir, DEALS)
    repairs.clean_deals(warehouse)
    return warehouse.read(DEALS)


def loan_holiday_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart that joins deal versions to their payment holidays and product names."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *LOAN_TABLES)
    repairs.rebuild_loan_holiday_mart(warehouse)
    return warehouse.read(LOAN_HOLIDAY_MART)


def loan_holiday_restore(
    spark: SparkSession, data_dir: str, deliveries_dir: str | None = None
) -> DataFrame:
    """Check and clean the loan source tables, load their feed files and rebuild the mart."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *LOAN_TABLES)
    repairs.restore_loan_holiday_mart(
        warehouse, resolve_deliveries(spark, data_dir, deliveries_dir)
    )
    return warehouse.read(LOAN_HOLIDAY_MART)


def loan_mart_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows and rows with no product name in the rebuilt mart, grouped and sorted by effective date."""
    return sort_rows(
        loan_checks.compute_mart_coverage(loan_holiday_mart(spark, data_dir)),
        "effective_from_date",
    )


def loan_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row counts and effective dates of the loan source tables."""
    return loan_checks.profile_effective_dates(
        *read_tables(spark, data_dir, *LOAN_TABLES)
    )


def loan_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find load dates present in deals but missing from holidays or products."""
    return loan_checks.find_missing_dates(*read_tables(spark, data_dir, *LOAN_TABLES))


def loan_orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products referenced by deals but missing from the product table."""
    return loan_checks.find_orphan_products(
        *read_tables(spark, data_dir, DEALS, PRODUCTS)
    )


def holidays_lost_by_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holiday versions excluded from the mart because no deal version has the same effective date."""
    return loan_checks.find_unmatched_holidays(
        *read_tables(spark, data_dir, DEALS, HOLIDAYS)
    )


def holiday_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment holidays that end after their last allowed date."""
    return loans.find_holiday_overruns(read_table(spark, data_dir, HOLIDAYS))


def holiday_term_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holiday versions that end before they start, or whose finish flag conflicts with their finish date."""
    return loan_checks.find_holiday_conflicts(read_table(spark, data_dir, HOLIDAYS))


def holiday_exposure_daily(
    spark: SparkSession, data_dir: str, period: Period = FIVE_QUARTERS
) -> DataFrame:
    """Compute daily loan exposure per product, including the portion on payment holiday."""
    return loans.compute_daily_exposure(
        *read_tables(spark, data_dir, DEALS, HOLIDAYS), period
    )


def client_exposure(
    spark: SparkSession, data_dir: str, day: date = MONTH.last
) -> DataFrame:
    """Compute each borrower's loan exposure as of `day`, including the portion on payment holiday."""
    return loans.compute_client_exposure(
        *read_tables(spark, data_dir, DEALS, HOLIDAYS, CLIENTS), day
    )
