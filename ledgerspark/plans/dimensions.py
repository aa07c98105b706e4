"""Audits and cleanup of dimension keys and validity periods."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    isnull,
    lead,
    least,
    lit,
    row_number,
    when,
)

from ledgerspark.functions.accounts import parse_ledger_account_key, has_known_type
from ledgerspark.operators.checks import find_key_violations
from ledgerspark.operators.history import (
    VALID_FROM,
    VALID_TO,
    drop_empty_intervals,
    get_versions_as_of,
    merge_intervals,
    max_previous_valid_to,
    select_versions,
)
from ledgerspark.operators.merge import union_all
from ledgerspark.plans.lookups import build_account_timeline, account_versions
from ledgerspark.schema import Table
from ledgerspark.tables import ACCOUNTS, CHART, CLIENTS

# Sentinel end date that the source systems use for open-ended versions.
OPEN_END_DATE = date(2999, 12, 31)
ACCOUNT_STATE_COLUMNS = (
    "account_number",
    "char_type",
    "currency_rk",
    "currency_code",
    "department_rk",
)


def violated_keys(sources: Mapping[Table, DataFrame]) -> DataFrame:
    """Find duplicate and null keys in tables whose intended key is an ID (`key_rk`) and a date (`key_date`)."""
    columns = ["table_name", "key_rk", "key_date"]
    keys = union_all(
        df.select(lit(table.name), *table.key).toDF(*columns)
        for table, df in sources.items()
    )
    return find_key_violations(keys, columns)


def find_gaps_and_overlaps(sources: Mapping[Table, DataFrame]) -> DataFrame:
    """Find gaps and overlaps between each version and its entity's earlier versions, with the affected date range."""
    entity_key = ["table_name", "entity_id"]
    all_versions = union_all(
        select_versions(df, table).select(
            lit(table.name).alias("table_name"),
            col(table.validity.entity).cast("bigint").alias("entity_id"),
            VALID_FROM,
            VALID_TO,
        )
        for table, df in sources.items()
    )
    findings = (
        drop_empty_intervals(all_versions)
        .withColumn("reach", max_previous_valid_to(entity_key))
        .filter(datediff(VALID_FROM, "reach") != 1)
    )
    is_gap = col(VALID_FROM) > col("reach")
    return findings.select(
        *entity_key,
        col(VALID_FROM).alias("version_start"),
        when(is_gap, "gap").otherwise("overlap").alias("kind"),
        when(is_gap, date_add("reach", 1))
        .otherwise(col(VALID_FROM))
        .alias("first_date"),
        when(is_gap, date_sub(VALID_FROM, 1))
        .otherwise(least(VALID_TO, "reach"))
        .alias("last_date"),
    )


def compact_account_versions(accounts: DataFrame) -> DataFrame:
    """Merge account versions into the fewest non-overlapping intervals that preserve each account's daily state."""
    merged = merge_intervals(
        build_account_timeline(accounts, None, *ACCOUNT_STATE_COLUMNS),
        ["account_rk", *ACCOUNT_STATE_COLUMNS],
    )
    renamed = merged.withColumnsRenamed(
        {VALID_FROM: ACCOUNTS.validity.start, VALID_TO: ACCOUNTS.validity.end}
    )
    return renamed.select(*ACCOUNTS.columns)


def find_chart_conflicts(accounts: DataFrame, chart: DataFrame, day: date) -> DataFrame:
    """Find accounts valid on `day` with an unknown type, no chart of accounts entry, or a type opposite to it."""
    accounts_as_of = get_versions_as_of(
        account_versions(accounts, "ledger_account", "char_type"), "account_rk", day
    )
    chart_as_of = get_versions_as_of(
        select_versions(chart, CHART, "characteristic", lit(True).alias("listed")),
        "ledger_account",
        day,
    )
    chart_as_of = chart_as_of.withColumnRenamed("ledger_account", "chart_key")
    reason = (
        when(~has_known_type(), "unknown_type")
        .when(isnull("listed"), "not_in_chart")
        .when(
            has_known_type("characteristic")
            & (col("characteristic") != col("char_type")),
            "opposite_type",
        )
    )
    joined = accounts_as_of.join(
        chart_as_of,
        parse_ledger_account_key("ledger_account") == col("chart_key"),
        "left",
    )
    return joined.select(
        *accounts_as_of.columns, "characteristic", reason.alias("reason")
    ).dropna(subset="reason")


def recompute_client_end_dates(clients: DataFrame) -> DataFrame:
    """End each client version on the day before the next starts, and flag versions whose stored end date differs."""
    stored_end_dates = (
        clients.dropna(subset=CLIENTS.key)
        .groupBy(*CLIENTS.key)
        .agg(
            F.min("effective_to_date").alias("earliest_end"),
            F.max("effective_to_date").alias("latest_end"),
            bool_or(isnull("effective_to_date")).alias("lacks_end"),
        )
    )
    client_window = Window.partitionBy("client_rk").orderBy("effective_from_date")
    end_date = coalesce(
        date_sub(lead("effective_from_date").over(client_window), 1),
        "latest_end",
        lit(OPEN_END_DATE),
    )
    return stored_end_dates.withColumns(
        {"version_no": row_number().over(client_window), "effective_to_date": end_date}
    ).selectExpr(
        *CLIENTS.key,
        "version_no",
        "effective_to_date",
        "lacks_end or earliest_end != effective_to_date or latest_end != effective_to_date as was_wrong",
    )
