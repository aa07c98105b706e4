"""Feed file ingestion and load audit reports."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from ledgerspark.jobs import loading, repairs
from ledgerspark.operators.checks import count_table_rows
from ledgerspark.plans.records import summarize_deliveries, compute_upsert_changes
from ledgerspark.queries.common import (
    DETAIL_TABLES,
    resolve_deliveries,
    create_sandbox_warehouse,
)
from ledgerspark.scratch import ScratchDir
from ledgerspark.sources import feeds
from ledgerspark.sources.data_folder import read_table
from ledgerspark.sources.run_log import SUCCESS
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.tables import ACCOUNTS, DEALS, PRODUCTS, QUARANTINE, SNAPSHOTS


def _load_and_read_feed(
    spark: SparkSession, data_dir: str, deliveries_dir: str | None, feed: feeds.Feed
) -> DataFrame:
    warehouse = create_sandbox_warehouse(spark, data_dir, feed.table)
    loading.load_feed(
        warehouse, resolve_deliveries(spark, data_dir, deliveries_dir), feed
    )
    return warehouse.read(feed.table).select(*feed.columns)


def load_balance_snapshots(
    spark: SparkSession, data_dir: str, deliveries_dir: str | None = None
) -> DataFrame:
    """Upsert every accepted balance file, oldest first, and return the month-end snapshots."""
    return _load_and_read_feed(spark, data_dir, deliveries_dir, feeds.SNAPSHOT_FEED)


def load_postings(
    spark: SparkSession, data_dir: str, deliveries_dir: str | None = None
) -> DataFrame:
    """Reload and return postings. They have no key, so each file overwrites the table with its distinct records."""
    return _load_and_read_feed(spark, data_dir, deliveries_dir, feeds.POSTING_FEED)


def load_accounts(
    spark: SparkSession, data_dir: str, deliveries_dir: str | None = None
) -> DataFrame:
    """Upsert and return account versions. The feed has no department column, so existing values are preserved."""
    return _load_and_read_feed(spark, data_dir, deliveries_dir, feeds.ACCOUNT_FEED)


def load_currencies(
    spark: SparkSession, data_dir: str, deliveries_dir: str | None = None
) -> DataFrame:
    """Upsert the Latin-1 currency files, normalizing incoming codes to integer format, and return all versions."""
    return _load_and_read_feed(spark, data_dir, deliveries_dir, feeds.CURRENCY_FEED)


def load_exchange_rates(
    spark: SparkSession, data_dir: str, deliveries_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected exchange rates, and return all rate versions."""
    return _load_and_read_feed(spark, data_dir, deliveries_dir, feeds.RATE_FEED)


def load_ledger_accounts(
    spark: SparkSession, data_dir: str, deliveries_dir: str | None = None
) -> DataFrame:
    """Upsert and return the chart of accounts. The feed contains only a subset of the table's columns."""
    return _load_and_read_feed(spark, data_dir, deliveries_dir, feeds.CHART_FEED)


def load_products(
    spark: SparkSession, data_dir: str, deliveries_dir: str | None = None
) -> DataFrame:
    """Reload and return loan products, keeping the last record for each version within a file."""
    return _load_and_read_feed(spark, data_dir, deliveries_dir, feeds.PRODUCT_FEED)


def load_deals(
    spark: SparkSession, data_dir: str, deliveries_dir: str | None = None
) -> DataFrame:
    """Deduplicate existing deal versions by key, upsert the incoming ones and return the result."""
    warehouse = create_sandbox_warehouse(spark, data_dir, DEALS)
    repairs.clean_deals(warehouse)
    loading.load_feed(
        warehouse, resolve_deliveries(spark, data_dir, deliveries_dir), feeds.DEAL_FEED
    )
    return warehouse.read(DEALS).select(*feeds.DEAL_FEED.columns)


def load_detail_layer(
    spark: SparkSession,
    data_dir: str,
    deliveries_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the six ledger feeds of every delivery, and return the outcome of each step."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, *DETAIL_TABLES, root=warehouse_dir
    )
    loading.load_deliveries(
        warehouse,
        resolve_deliveries(spark, data_dir, deliveries_dir),
        feeds.DETAIL_LAYER,
    )
    return loading.get_completed_steps(warehouse, feeds.DETAIL_LAYER)


def load_loan_layer(
    spark: SparkSession,
    data_dir: str,
    deliveries_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the deals and products of every delivery, and return the outcome of each step."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, DEALS, PRODUCTS, root=warehouse_dir
    )
    repairs.load_loan_layer(
        warehouse, resolve_deliveries(spark, data_dir, deliveries_dir)
    )
    return loading.get_completed_steps(warehouse, feeds.LOAN_LAYER)


class _SimulatedCrash(BaseException):
    """Simulates a killed process. Extends BaseException so that no error handler records an outcome."""


def load_detail_layer_restart(
    spark: SparkSession, data_dir: str, deliveries_dir: str | None = None
) -> DataFrame:
    """Simulate a crash at the ledger load's first posting step, resume the load and return totals per feed."""

    def crash_on_posting_feed(_: int, feed: feeds.Feed) -> None:
        if feed is feeds.POSTING_FEED:
            raise _SimulatedCrash

    deliveries = resolve_deliveries(spark, data_dir, deliveries_dir)
    warehouse = create_sandbox_warehouse(spark, data_dir, *DETAIL_TABLES)
    with suppress(_SimulatedCrash):
        loading.load_deliveries(
            warehouse, deliveries, feeds.DETAIL_LAYER, on_start=crash_on_posting_feed
        )
    resumed_warehouse = Warehouse(spark, warehouse.root)
    loading.load_deliveries(resumed_warehouse, deliveries, feeds.DETAIL_LAYER)

    successful_steps = loading.get_completed_steps(
        resumed_warehouse, feeds.DETAIL_LAYER
    ).filter(col("status") == SUCCESS)
    load_totals = successful_steps.groupBy("feed").agg(
        count("*").alias("files_loaded"), F.sum("rows_loaded").alias("rows_loaded")
    )
    row_counts = count_table_rows(
        {feed.name: resumed_warehouse.read(feed.table) for feed in feeds.DETAIL_LAYER}
    ).toDF("feed", "table_rows")
    return (
        row_counts.join(load_totals, "feed", "left")
        .fillna(0)
        .select("feed", "files_loaded", "rows_loaded", "table_rows")
    )


def run_history(
    spark: SparkSession, data_dir: str, deliveries_dir: str | None = None
) -> DataFrame:
    """Load the balance files and return the resulting run log entries, newest first."""
    warehouse = create_sandbox_warehouse(spark, data_dir, SNAPSHOTS)
    loading.load_feed(
        warehouse,
        resolve_deliveries(spark, data_dir, deliveries_dir),
        feeds.SNAPSHOT_FEED,
    )
    return warehouse.log.history(SNAPSHOTS.process_name).drop("details")


def feed_bad_records(
    spark: SparkSession, data_dir: str, deliveries_dir: str | None = None
) -> DataFrame:
    """Validate all feeds, quarantine invalid records and return them with their rejection reasons."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    loading.quarantine_bad_records(
        warehouse, resolve_deliveries(spark, data_dir, deliveries_dir), feeds.FEEDS
    )
    return warehouse.read(QUARANTINE).select("line_id", "feed", "delivery_no", "reason")


def feed_duplicate_counts(
    spark: SparkSession, data_dir: str, deliveries_dir: str | None = None
) -> DataFrame:
    """Count the records that deduplication removes from each ledger or loan file that passes validation."""
    deliveries = resolve_deliveries(spark, data_dir, deliveries_dir)
    file_stats = summarize_deliveries(
        {
            feed: deliveries.records(feed)
            for feed in (*feeds.DETAIL_LAYER, *feeds.LOAN_LAYER)
        }
    )
    return file_stats.filter(isnull("refusal")).drop("refusal", "days")


def account_feed_changes(
    spark: SparkSession, data_dir: str, deliveries_dir: str | None = None
) -> DataFrame:
    """Return an audit trail of the account versions inserted and the columns updated by each accepted file."""
    feed = feeds.ACCOUNT_FEED
    deliveries = resolve_deliveries(spark, data_dir, deliveries_dir)
    staged = loading.StagedFeed.prepare(
        deliveries.records(feed), feed, ScratchDir(spark)
    )
    return compute_upsert_changes(
        read_table(spark, data_dir, ACCOUNTS),
        staged.good_records(*staged.accepted()),
        feed,
    )
