"""Queries that build and report on the daily turnover and balance marts."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.functions.dates import ONE_DAY, Period
from ledgerspark.jobs import daily_marts
from ledgerspark.operators.checks import collect_distinct_dates
from ledgerspark.plans import balances, turnover
from ledgerspark.queries.common import (
    LEDGER_TABLES,
    MONTH,
    QUARTER,
    read_balance_inputs,
    create_sandbox_warehouse,
)
from ledgerspark.queries.loading import load_exchange_rates
from ledgerspark.scratch import materialize
from ledgerspark.sources.data_folder import read_table, read_tables
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.tables import (
    ACCOUNTS,
    BALANCE_MART,
    POSTINGS,
    RATES,
    SNAPSHOTS,
    TURNOVER_MART,
)


def seed_opening_balances(
    spark: SparkSession, data_dir: str, day: date = MONTH.eve
) -> DataFrame:
    """Seed the balance mart from a snapshot, with rouble equivalents."""
    warehouse = create_sandbox_warehouse(spark, data_dir, SNAPSHOTS, ACCOUNTS, RATES)
    daily_marts.seed_balances(warehouse, day)
    return warehouse.read(BALANCE_MART)


def unconverted_opening_balances(
    spark: SparkSession, data_dir: str, day: date = MONTH.eve
) -> DataFrame:
    """Find foreign-currency balances seeded at the fallback rate of 1 because no account version is valid on `day`."""
    return balances.find_unconverted_openings(
        *read_tables(spark, data_dir, SNAPSHOTS, ACCOUNTS, RATES), day
    )


def account_turnover_mart(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Store each account's daily credits and debits in its currency and roubles, for `period` or all posting dates."""
    warehouse = create_sandbox_warehouse(spark, data_dir, POSTINGS, ACCOUNTS, RATES)
    days = (
        period.days()
        if period
        else collect_distinct_dates(warehouse.read(POSTINGS), "oper_date")
    )
    daily_marts.build_turnover_mart(warehouse, days)
    return warehouse.read(TURNOVER_MART)


def account_balance_day(
    spark: SparkSession, data_dir: str, day: date = MONTH.first
) -> DataFrame:
    """Run the nightly incremental build of the balance mart for `day`, using the previous day's balances."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *LEDGER_TABLES)
    daily_marts.ensure_opening_balances(warehouse, Period.of_day(day))
    daily_marts.build_turnover_mart(warehouse, [day])
    daily_marts.build_balance_mart_for_day(warehouse, day)
    return warehouse.read(BALANCE_MART, [day])


def account_balance_mart(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Build the turnover and balance marts for `period`, and return each account's daily closing balances."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *LEDGER_TABLES)
    daily_marts.ensure_opening_balances(warehouse, period)
    daily_marts.build_daily_marts(warehouse, period)
    return warehouse.read(BALANCE_MART, period.days())


def daily_marts_restart(
    spark: SparkSession,
    data_dir: str,
    period: Period = QUARTER,
    stop_after: date = date(2018, 2, 14),
) -> DataFrame:
    """Simulate an interrupted backfill, resume it from the stored state and return daily control totals."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *LEDGER_TABLES)
    daily_marts.backfill(warehouse, Period(period.first, stop_after))
    resumed_warehouse = Warehouse(spark, warehouse.root)
    daily_marts.backfill(resumed_warehouse, period)
    return daily_marts.compute_control_totals(resumed_warehouse, period)


def late_posting_restatement(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Close `period` with postings received by its end, apply late-arriving ones and return the restated balances."""
    cutoff = datetime.combine(period.last + ONE_DAY, time.min)
    warehouse = create_sandbox_warehouse(spark, data_dir, *LEDGER_TABLES)
    daily_marts.ensure_opening_balances(warehouse, period)
    daily_marts.build_daily_marts(warehouse, period, received_before=cutoff)
    return daily_marts.apply_late_postings(warehouse, period, cutoff)


def top_accounts_by_turnover(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top accounts by rouble turnover for each ledger account and month."""
    return turnover.find_top_accounts(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS, RATES), places
    )


def rate_fallback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign-currency turnover converted at the fallback rate of 1 because no rate exists for its date."""
    return turnover.find_rate_fallbacks(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS, RATES)
    )


def rate_correction_impact(
    spark: SparkSession, data_dir: str, deliveries_dir: str | None = None
) -> DataFrame:
    """Compute the impact of incoming exchange rates on each account's daily rouble turnover."""
    corrected_rates = load_exchange_rates(spark, data_dir, deliveries_dir)
    return turnover.compute_rate_correction_impact(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS, RATES), corrected_rates
    )


def _build_balance_spans(
    spark: SparkSession, data_dir: str, period: Period, *attributes: str
) -> DataFrame:
    return balances.compute_balance_spans(
        *read_balance_inputs(spark, data_dir, period), period, *attributes
    )


def average_daily_balance(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Compute the average, min and max daily rouble balance per account and month, used for interest and reserves."""
    return balances.compute_average_balances(
        _build_balance_spans(spark, data_dir, period)
    )


def negative_balance_spells(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Find periods of consecutive days when an account was overdrawn, with the minimum balance of each."""
    return balances.find_negative_balance_periods(
        _build_balance_spans(spark, data_dir, period)
    )


def dropped_balances(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Find balances dropped from the mart without a posting because the account expired or no longer has a type."""
    return balances.dropped_balances(
        _build_balance_spans(spark, data_dir, period), period
    )


def balance_aging(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Split each positive closing balance into aging buckets. Funds from the opening balance count as `older`."""
    opening_balances, daily_turnover, accounts = read_balance_inputs(
        spark, data_dir, period
    )
    daily_turnover = materialize(daily_turnover)
    return balances.compute_balance_aging(
        balances.compute_balance_spans(
            opening_balances, daily_turnover, accounts, period
        ),
        daily_turnover,
        period.last,
    )


def currency_position_daily(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Compute the bank's assets, liabilities and net position per day and currency."""
    return balances.compute_currency_positions(
        _build_balance_spans(spark, data_dir, period, "currency_rk")
    )


def fx_revaluation(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Revalue foreign-currency balances at the period-end rate and compute the difference from rouble book value."""
    spans = _build_balance_spans(
        spark, data_dir, period, "currency_rk", "currency_code"
    )
    return balances.revalue_balances(
        spans, read_table(spark, data_dir, RATES), period.last
    )
