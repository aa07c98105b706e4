"""Streaming queries that process all available files in `arrivals_dir` (default: the source table), then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark import tables
from ledgerspark.functions.dates import Period
from ledgerspark.queries.common import QUARTER, create_sandbox_warehouse
from ledgerspark.schema import Table
from ledgerspark.sources.data_folder import get_table_location
from ledgerspark.sources.feeds import SNAPSHOT_FEED
from ledgerspark.sources.warehouse import is_warehouse
from ledgerspark.streaming import continuity, postings, records
from ledgerspark.streaming.batches import StreamSource


def _resolve_stream_source(
    spark: SparkSession, data_dir: str, arrivals_dir: str | None, table: Table
) -> StreamSource:
    if not arrivals_dir and is_warehouse(spark, data_dir):
        raise ValueError(
            "no files arrive in a warehouse; name their folder as arrivals_dir"
        )
    return StreamSource(arrivals_dir or get_table_location(data_dir, table))


def stream_account_turnover(
    spark: SparkSession, data_dir: str, arrivals_dir: str | None = None
) -> DataFrame:
    """Incrementally update the turnover mart from the posting stream."""
    warehouse = create_sandbox_warehouse(spark, data_dir, tables.ACCOUNTS, tables.RATES)
    source = _resolve_stream_source(spark, data_dir, arrivals_dir, tables.POSTINGS)
    postings.keep_turnover_current(warehouse, source).awaitTermination()
    return warehouse.read(tables.TURNOVER_MART)


def stream_account_balances(
    spark: SparkSession,
    data_dir: str,
    period: Period = QUARTER,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Update each account's period-end balance from the posting stream, including backdated postings."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, tables.SNAPSHOTS, tables.ACCOUNTS, tables.RATES
    )
    source = _resolve_stream_source(spark, data_dir, arrivals_dir, tables.POSTINGS)
    postings.keep_balances_current(warehouse, source, period).awaitTermination()
    return warehouse.read(tables.CURRENT_BALANCES)


def stream_posting_dedup(
    spark: SparkSession, data_dir: str, arrivals_dir: str | None = None
) -> DataFrame:
    """Deduplicate the posting stream and return each distinct posting with its occurrence count."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    source = _resolve_stream_source(spark, data_dir, arrivals_dir, tables.POSTINGS)
    postings.keep_postings_distinct(warehouse, source).awaitTermination()
    return warehouse.read(tables.DISTINCT_POSTINGS)


def stream_arrival_monitor(
    spark: SparkSession, data_dir: str, arrivals_dir: str | None = None
) -> DataFrame:
    """Count total and backdated postings by arrival hour."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    source = _resolve_stream_source(spark, data_dir, arrivals_dir, tables.POSTINGS)
    postings.monitor_arrivals(warehouse, source).awaitTermination()
    return warehouse.read(tables.HOURLY_ARRIVALS)


def stream_balance_upsert(
    spark: SparkSession, data_dir: str, arrivals_dir: str | None = None
) -> DataFrame:
    """Upsert incoming balance records into the snapshot table, quarantining invalid records individually."""
    warehouse = create_sandbox_warehouse(spark, data_dir, tables.SNAPSHOTS)
    source = _resolve_stream_source(spark, data_dir, arrivals_dir, tables.FEED_RECORDS)
    records.upsert_arriving_records(warehouse, source, SNAPSHOT_FEED).awaitTermination()
    return warehouse.read(tables.SNAPSHOTS)


def stream_continuity_breaks(
    spark: SparkSession, data_dir: str, arrivals_dir: str | None = None
) -> DataFrame:
    """Track continuity breaks in a stream of daily balances that may arrive out of order."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    source = _resolve_stream_source(
        spark, data_dir, arrivals_dir, tables.DAILY_BALANCES
    )
    continuity.keep_breaks_current(warehouse, source).awaitTermination()
    return warehouse.read(tables.CURRENT_BREAKS).drop("month")
