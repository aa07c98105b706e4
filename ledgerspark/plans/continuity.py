"""Continuity of the second source system's daily balances: each opening should equal the previous day's closing.

Previous and next refer to an account's adjacent rows, regardless of date gaps. Rows with duplicate dates are ordered
by their amounts, so results don't depend on storage order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    last,
    lead,
    when,
)

from ledgerspark.functions.dates import explode_date_range, is_in_dates
from ledgerspark.functions.money import to_money, total
from ledgerspark.operators.checks import (
    collect_distinct_dates,
    has_null,
    find_mismatches,
)
from ledgerspark.operators.history import join_versions, select_versions
from ledgerspark.operators.merge import union_all
from ledgerspark.operators.sequence import SkewAwareWindow
from ledgerspark.operators.skew import HotKeys
from ledgerspark.plans.lookups import account_versions
from ledgerspark.scratch import ScratchDir
from ledgerspark.tables import CONTINUITY_BREAKS, CURRENCIES, DAILY_BALANCES

ROW_ORDER = ("effective_date", "account_out_sum", "account_in_sum")
UNKNOWN_CURRENCY = "-1"


def build_account_window(
    balances: DataFrame, scratch: ScratchDir | None = None, hot: HotKeys | None = None
) -> SkewAwareWindow:
    """Build an ordered, skew-aware window partitioned by account. Rows with a null account form their own partition."""
    return SkewAwareWindow(balances, "account_rk", ROW_ORDER, scratch, hot)


def find_continuity_breaks(window: SkewAwareWindow) -> DataFrame:
    """Find rows that follow a non-null closing balance and have a null or different opening balance."""
    breaks = find_mismatches(
        window.with_previous("account_out_sum", "prev_out_sum"),
        "account_in_sum",
        "prev_out_sum",
    )
    return breaks.select(*CONTINUITY_BREAKS.columns)


def fix_openings_from_closings(window: SkewAwareWindow) -> DataFrame:
    """Set each opening balance to the previous closing, if non-null. Rows with a null account or date are unchanged."""
    prev_closing = when(~has_null(DAILY_BALANCES.key), col("prev_out_sum"))
    with_prev_closing = window.with_previous("account_out_sum", "prev_out_sum")
    return with_prev_closing.withColumn(
        "account_in_sum", coalesce(prev_closing, "account_in_sum")
    ).drop("prev_out_sum")


def fix_closings_from_openings(window: SkewAwareWindow) -> DataFrame:
    """Set each closing balance to the next opening, if non-null."""
    with_next_opening = window.with_next("account_in_sum", "next_in_sum")
    return with_next_opening.withColumn(
        "account_out_sum", coalesce("next_in_sum", "account_out_sum")
    ).drop("next_in_sum")


def with_department_and_currency(
    balances: DataFrame,
    accounts: DataFrame,
    currencies: DataFrame,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each row to all account versions with a department, and all currency names, valid on its effective date."""
    department_versions = account_versions(
        accounts, "department_rk", "currency_code"
    ).filter(col("department_rk").isNotNull())
    currency_names = select_versions(
        currencies, CURRENCIES, "currency_code", "currency_name"
    ).drop("currency_rk")
    with_department = join_versions(
        balances, department_versions, "account_rk", "effective_date", "inner", hot
    )
    enriched = join_versions(
        with_department, currency_names, "currency_code", "effective_date"
    ).fillna(UNKNOWN_CURRENCY, "currency_name")
    other_columns = [name for name in balances.columns if name != "account_rk"]
    return enriched.select(
        "account_rk", "currency_name", "department_rk", *other_columns
    )


def build_corrected_openings_report(
    balances: DataFrame, accounts: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Report openings corrected from closings. Rows without a department are dropped only after the correction."""
    window = build_account_window(balances.dropna(subset="account_rk"))
    return with_department_and_currency(
        fix_openings_from_closings(window), accounts, currencies, window.hot
    )


def build_corrected_closings_report(
    balances: DataFrame, accounts: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Report closings corrected from openings."""
    window = build_account_window(balances.dropna(subset="account_rk"))
    return with_department_and_currency(
        fix_closings_from_openings(window), accounts, currencies, window.hot
    )


def compute_department_totals(
    balances: DataFrame, accounts: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Compute the totals of `build_corrected_openings_report` per day, department and currency.

    A `row_count` above `account_count` indicates duplicate account-days. Duplicates are pre-aggregated, so the joins
    receive one row per account and day.
    """
    daily_totals = (
        fix_openings_from_closings(
            build_account_window(balances.dropna(subset="account_rk"))
        )
        .groupBy(*DAILY_BALANCES.key)
        .agg(
            count("*").alias("row_count"),
            F.sum("account_in_sum").alias("opening_sum"),
            F.sum("account_out_sum").alias("closing_sum"),
        )
    )
    enriched = with_department_and_currency(daily_totals, accounts, currencies)
    return enriched.groupBy("effective_date", "department_rk", "currency_name").agg(
        count_distinct("account_rk").alias("account_count"),
        F.sum("row_count").alias("row_count"),
        total("opening_sum").alias("opening_sum"),
        total("closing_sum").alias("closing_sum"),
    )


def forward_fill_balances(balances: DataFrame) -> DataFrame:
    """Forward-fill closing balances to one row per account and day between its first and last reported dates."""
    grouped = balances.dropna(subset=DAILY_BALANCES.key).groupBy(*DAILY_BALANCES.key)
    closings = grouped.agg(F.max("account_out_sum").alias("closing"))
    account_window = Window.partitionBy("account_rk").orderBy("effective_date")
    closing_date = when(col("closing").isNotNull(), col("effective_date"))
    filled_spans = closings.select(
        "account_rk",
        col("effective_date").alias("reported_on"),
        coalesce(
            date_sub(lead("effective_date").over(account_window), 1), "effective_date"
        ).alias("carried_to"),
        last("closing", ignorenulls=True).over(account_window).alias("account_out_sum"),
        F.max(closing_date).over(account_window).alias("source_date"),
    )
    return filled_spans.withColumn(
        "effective_date", explode_date_range("reported_on", "carried_to")
    ).select(
        "account_rk",
        "effective_date",
        "account_out_sum",
        "source_date",
        (col("effective_date") == col("reported_on")).alias("reported"),
    )


def reconcile_snapshots(snapshots: DataFrame, balances: DataFrame) -> DataFrame:
    """Reconcile the two systems on the snapshot dates, for accounts present in the second system."""
    # Non-snapshot dates collapse into one null-dated row per account, which only marks it as present in that system.
    on_date = when(
        is_in_dates("effective_date", collect_distinct_dates(snapshots, "on_date")),
        col("effective_date"),
    )
    sources = [
        snapshots.selectExpr(
            "on_date",
            "account_rk",
            "balance_out",
            "true as in_snapshot",
            "false as in_daily",
        ),
        balances.dropna(subset="account_rk")
        .withColumn("on_date", on_date)
        .selectExpr(
            "on_date",
            "account_rk",
            "account_out_sum",
            "false as in_snapshot",
            "true as in_daily",
        ),
    ]
    combined = (
        union_all(sources)
        .groupBy("on_date", "account_rk")
        .agg(
            F.max("balance_out").alias("snapshot_balance"),
            F.max("account_out_sum").alias("daily_balance"),
            bool_or("in_snapshot").alias("in_snapshot"),
            bool_or("in_daily").alias("in_daily"),
        )
        .withColumn("known", bool_or("in_daily").over(Window.partitionBy("account_rk")))
        .filter("known and on_date is not null")
    )
    snapshot_balance = col("snapshot_balance")
    daily_balance = col("daily_balance")
    status = (
        when(~col("in_snapshot"), "no_snapshot")
        .when(~col("in_daily"), "no_daily")
        .when(snapshot_balance.eqNullSafe(daily_balance), "match")
        .otherwise("differs")
    )
    difference = to_money(snapshot_balance - daily_balance).alias("difference")
    return combined.select(
        "on_date",
        "account_rk",
        snapshot_balance,
        daily_balance,
        difference,
        status.alias("status"),
    )
