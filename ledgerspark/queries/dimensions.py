"""Data quality checks and cleanup for keys and validity periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.jobs import repairs
from ledgerspark.operators.dedup import find_dropped_duplicates
from ledgerspark.plans import dimensions
from ledgerspark.queries.common import MONTH, create_sandbox_warehouse
from ledgerspark.sources.data_folder import read_table, read_tables
from ledgerspark.tables import (
    ACCOUNTS,
    CHART,
    CLIENTS,
    CURRENCIES,
    DAILY_BALANCES,
    DEALS,
    HOLIDAYS,
    PRODUCTS,
    RATES,
)

UNKEYED_TABLES = (CLIENTS, DEALS, HOLIDAYS, PRODUCTS, DAILY_BALANCES)
DATED_DIMENSIONS = (ACCOUNTS, CURRENCIES, RATES, CHART)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null keys in source tables that have no enforced primary key."""
    return dimensions.violated_keys(
        {table: read_table(spark, data_dir, table) for table in UNKEYED_TABLES}
    )


def version_gaps_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps in the validity periods of accounts, currencies, rates and the chart of accounts."""
    return dimensions.find_gaps_and_overlaps(
        {table: read_table(spark, data_dir, table) for table in DATED_DIMENSIONS}
    )


def account_version_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the account history into a minimal set of non-overlapping versions."""
    return dimensions.compact_account_versions(read_table(spark, data_dir, ACCOUNTS))


def account_chart_conflicts(
    spark: SparkSession, data_dir: str, day: date = MONTH.last
) -> DataFrame:
    """Find accounts whose type or number conflicts with the chart of accounts and would misstate the trial balance."""
    return dimensions.find_chart_conflicts(
        *read_tables(spark, data_dir, ACCOUNTS, CHART), day
    )


def client_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report and remove duplicate client versions, and return the updated table."""
    warehouse = create_sandbox_warehouse(spark, data_dir, CLIENTS)
    repairs.clean_clients(warehouse)
    return warehouse.read(CLIENTS)


def client_cleanup_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List client rows that deduplication would drop, so any that differ from the retained row can be reviewed."""
    return find_dropped_duplicates(read_table(spark, data_dir, CLIENTS), CLIENTS.key)


def client_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute client validity periods so that each version ends the day before the next begins."""
    return dimensions.recompute_client_end_dates(read_table(spark, data_dir, CLIENTS))
