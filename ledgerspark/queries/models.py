"""Forecasting, segmentation and risk scoring queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.functions.dates import Period
from ledgerspark.jobs.scoring import score_holiday_propensity
from ledgerspark.models import forecast, segments, unusual
from ledgerspark.queries.common import QUARTER, create_sandbox_warehouse
from ledgerspark.sources.data_folder import read_table, read_tables
from ledgerspark.tables import (
    ACCOUNTS,
    DEALS,
    HOLIDAY_SCORES,
    HOLIDAYS,
    POSTINGS,
    RATES,
)

LAST_FORTNIGHT = Period(date(2018, 3, 18), QUARTER.last)


def holiday_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = date(2017, 10, 1)
) -> DataFrame:
    """Train on loans that start before `cutoff` and predict the probability of a payment holiday for newer loans."""
    warehouse = create_sandbox_warehouse(spark, data_dir, DEALS, HOLIDAYS)
    score_holiday_propensity(warehouse, cutoff)
    return warehouse.read(HOLIDAY_SCORES)


def posting_volume_forecast(
    spark: SparkSession, data_dir: str, horizon: Period = LAST_FORTNIGHT
) -> DataFrame:
    """Return forecast and actual debit posting counts per ledger account for each day in `horizon`."""
    return forecast.forecast_volumes(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS), horizon
    )


def account_segments(
    spark: SparkSession, data_dir: str, segment_count: int = 6
) -> DataFrame:
    """Segment accounts by debit count, credit count and number of active days."""
    return segments.segment_accounts(
        read_table(spark, data_dir, POSTINGS), segment_count
    )


def unusual_postings(
    spark: SparkSession, data_dir: str, places: int | None = None
) -> DataFrame:
    """Rank postings by how anomalous they are for their account, optionally keeping only the top `places`."""
    ranked = unusual.rank_unusual_postings(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS, RATES)
    )
    return ranked if places is None else ranked.filter(ranked["place"] <= places)
