"""Account statements, accounting checks, approximate aggregates and graph analytics over postings."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.functions.dates import Period
from ledgerspark.plans import estimates, payment_graph, postings
from ledgerspark.queries.common import QUARTER
from ledgerspark.sources.data_folder import read_table, read_tables
from ledgerspark.tables import ACCOUNTS, POSTINGS, RATES

LAST_MONTH = QUARTER.months()[-1]
ONE_ROUBLE = Decimal(1)


def posting_legs_rub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert both legs of every posting to roubles, once per account and rate version valid on the posting date."""
    return postings.convert_legs_to_roubles(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS, RATES)
    )


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's postings in order, with a running total of net movement."""
    return postings.build_account_statements(read_table(spark, data_dir, POSTINGS))


def double_entry_control(
    spark: SparkSession, data_dir: str, tolerance: Decimal = ONE_ROUBLE
) -> DataFrame:
    """Check whether each day's rouble debits and credits match within `tolerance`."""
    return postings.double_entry_control(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS, RATES), tolerance
    )


def ledger_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly matrix of flows between ledger accounts."""
    return postings.ledger_correspondence(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS, RATES)
    )


def posting_reversals(
    spark: SparkSession, data_dir: str, within_days: int = 3
) -> DataFrame:
    """Find postings offset by a reversing entry at most `within_days` days later."""
    return postings.find_reversals(read_table(spark, data_dir, POSTINGS), within_days)


def unmatched_posting_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts referenced by postings that are unknown or have no version valid on the posting date."""
    return postings.find_unmatched_accounts(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS)
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, period: Period = LAST_MONTH
) -> DataFrame:
    """Find open accounts with no postings in `period`, and report how long they have been inactive."""
    return postings.dormant_accounts(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS), period
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts with postings, per day and per month."""
    return estimates.estimate_active_accounts(read_table(spark, data_dir, POSTINGS))


def approx_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct counterparties per account."""
    return estimates.estimate_counterparty_counts(read_table(spark, data_dir, POSTINGS))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of debit amounts per month and currency."""
    return estimates.estimate_amount_quantiles(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS)
    )


def linked_account_groups(
    spark: SparkSession, data_dir: str, min_days: int = 3
) -> DataFrame:
    """Find connected components of accounts linked by recurring payments in both directions."""
    return payment_graph.find_linked_groups(
        read_table(spark, data_dir, POSTINGS), min_days
    )


def account_flow_rank(
    spark: SparkSession, data_dir: str, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank in the payment graph."""
    return payment_graph.compute_account_pagerank(
        read_table(spark, data_dir, POSTINGS), steps, damping
    )


def funds_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reachable by funds from unregistered accounts, with the earliest possible arrival at each."""
    return payment_graph.trace_funds(*read_tables(spark, data_dir, POSTINGS, ACCOUNTS))
