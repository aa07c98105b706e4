"""The loan holiday mart and exposure reports, built from loan deals, payment holidays and products."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, when

from ledgerspark.functions.dates import Period
from ledgerspark.functions.money import total
from ledgerspark.operators.dedup import keep_any, keep_first, keep_last
from ledgerspark.operators.history import (
    VALID_FROM,
    VALID_TO,
    clip,
    compute_daily_totals,
    get_versions_as_of,
    flag_covered_intervals,
    build_timeline,
    filter_valid_at,
    select_versions,
)
from ledgerspark.schema import TOTAL
from ledgerspark.tables import CLIENTS, DEALS, HOLIDAYS, LOAN_HOLIDAY_MART, PRODUCTS


def deduplicate_deal_versions(deals: DataFrame) -> DataFrame:
    """Keep the first stored row of each deal version, dropping rows with a null in any key column."""
    return keep_first(deals.dropna(subset=DEALS.key), DEALS.key, "row_seq")


def select_deduplicated_deals(deals: DataFrame, *columns: str) -> DataFrame:
    """Apply `deduplicate_deal_versions` to the key and `columns` only, to avoid shuffling long names and numbers."""
    return deduplicate_deal_versions(
        deals.select("row_seq", *DEALS.key, *columns)
    ).drop("row_seq")


def deal_versions(deals: DataFrame, *attributes: str) -> DataFrame:
    """Return deduplicated deal versions with their validity periods and the requested attributes."""
    return select_versions(
        select_deduplicated_deals(deals, "effective_to_date", *attributes),
        DEALS,
        *attributes,
    )


def loan_holiday_info(
    deals: DataFrame, holidays: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per deal version, with the holiday and product name whose versions start on the same day.

    Effective dates come from the holiday, so they are null for deals without one. All three sources are deduplicated
    by key first to prevent join fan-out.
    """
    deduped_deals = keep_first(deals.drop("effective_to_date"), DEALS.key, "row_seq")
    deduped_holidays = keep_any(holidays, HOLIDAYS.key).withColumn(
        "holiday_from_date", col("effective_from_date")
    )
    deduped_products = keep_any(
        products.select(*PRODUCTS.key, "product_name"), PRODUCTS.key
    )
    return (
        deduped_deals.join(deduped_holidays, list(HOLIDAYS.key), "left")
        .join(deduped_products, list(PRODUCTS.key), "left")
        .drop("effective_from_date")
        .withColumnsRenamed(
            {"holiday_from_date": "effective_from_date", "deal_num": "deal_number"}
        )
        .select(*LOAN_HOLIDAY_MART.columns)
    )


def holiday_finish_date() -> Column:
    """Return a holiday's actual finish date, falling back to the planned date while it is ongoing."""
    return coalesce("loan_holiday_fact_finish_date", "loan_holiday_finish_date")


def build_holiday_spans(holidays: DataFrame) -> DataFrame:
    """Intersect each holiday row's validity period with the range from its holiday start date to its finish date."""
    holiday_versions = select_versions(
        holidays,
        HOLIDAYS,
        "loan_holiday_start_date",
        holiday_finish_date().alias("finish"),
    )
    return clip(holiday_versions, col("loan_holiday_start_date"), col("finish")).select(
        "deal_rk", VALID_FROM, VALID_TO
    )


def find_holiday_overruns(holidays: DataFrame) -> DataFrame:
    """Find holidays whose latest version has a finish date after the last allowed date."""
    holiday_key = ["deal_rk", "loan_holiday_start_date"]
    version_dates = (
        holidays.dropna(subset=[*holiday_key, "effective_from_date"])
        .groupBy(*holiday_key, "effective_from_date")
        .agg(
            F.max(holiday_finish_date()).alias("finish_date"),
            F.max("loan_holiday_last_possible_date").alias("last_possible_date"),
        )
    )
    latest_versions = keep_last(version_dates, holiday_key, "effective_from_date").drop(
        "effective_from_date"
    )
    return latest_versions.withColumn(
        "days_over", datediff("finish_date", "last_possible_date")
    ).filter("days_over > 0")


def compute_daily_exposure(
    deals: DataFrame, holidays: DataFrame, period: Period
) -> DataFrame:
    """Count and sum deals per day and product, in total and on holiday, without exploding deals into daily rows."""
    deal_timeline = build_timeline(
        deal_versions(deals, "product_rk", "deal_sum"), "deal_rk", period
    )
    spans = flag_covered_intervals(
        deal_timeline,
        clip(build_holiday_spans(holidays), period.first, period.last),
        "deal_rk",
        "paused",
    )
    measures = {
        "deal_count": lit(1),
        "deal_sum": col("deal_sum"),
        "holiday_count": col("paused").cast("int"),
        "holiday_sum": when(col("paused"), col("deal_sum")),
    }
    totals = compute_daily_totals(spans, ["product_rk"], measures)
    return totals.withColumns(
        {name: col(name).cast(TOTAL) for name in ("deal_sum", "holiday_sum")}
    )


def compute_client_exposure(
    deals: DataFrame, holidays: DataFrame, clients: DataFrame, day: date
) -> DataFrame:
    """Compute each borrower's loan exposure on `day`. Deals are aggregated per client before the client lookup."""
    deals_as_of = get_versions_as_of(
        deal_versions(deals, "client_rk", "deal_sum"), "deal_rk", day
    )
    deals_on_holiday = (
        filter_valid_at(build_holiday_spans(holidays), day)
        .select("deal_rk")
        .distinct()
        .withColumn("paused", lit(True))
    )
    client_totals = (
        deals_as_of.join(deals_on_holiday, "deal_rk", "left")
        .groupBy("client_rk")
        .agg(
            count("*").alias("deal_count"),
            total("deal_sum").alias("deal_sum"),
            total(when(col("paused"), col("deal_sum"))).alias("holiday_sum"),
        )
    )
    known_clients = (
        filter_valid_at(select_versions(clients, CLIENTS), day)
        .select("client_rk")
        .distinct()
        .withColumn("known", lit(True))
    )
    return client_totals.join(known_clients, "client_rk", "left").select(
        "client_rk",
        col("known").isNotNull().alias("client_known"),
        "deal_count",
        "deal_sum",
        "holiday_sum",
    )
