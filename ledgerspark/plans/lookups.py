"""Point-in-time lookups of the account version and exchange rate valid on a fact's date.

`days` lists the dates present in the facts and is used to prune versions. No broadcast hints are used: Spark
broadcasts a join side that is under its size threshold, and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ledgerspark.functions.accounts import ledger_account
from ledgerspark.functions.dates import Period
from ledgerspark.operators.checks import collect_distinct_dates
from ledgerspark.operators.history import (
    VALID_FROM,
    VALID_TO,
    clip,
    join_versions,
    explode_to_days,
    build_timeline,
    select_versions,
)
from ledgerspark.operators.skew import HotKeys, find_hot_keys
from ledgerspark.tables import ACCOUNTS, RATES


def account_versions(accounts: DataFrame, *attributes: str) -> DataFrame:
    """Return account versions with the requested attributes, which may include the derived `ledger_account`."""
    return select_versions(
        accounts.withColumn("ledger_account", ledger_account("account_number")),
        ACCOUNTS,
        *attributes,
    )


def get_rate_versions(rates: DataFrame) -> DataFrame:
    return select_versions(rates, RATES, "reduced_cource")


def build_account_timeline(
    accounts: DataFrame, period: Period | None, *attributes: str
) -> DataFrame:
    """Build non-overlapping account versions, clipped to `period` if given.

    `accounts` may already be a timeline covering the period and attributes; overlap resolution is then skipped.
    """
    if VALID_FROM not in accounts.columns:
        return build_timeline(
            account_versions(accounts, *attributes), "account_rk", period
        )
    timeline = accounts.select("account_rk", VALID_FROM, VALID_TO, *attributes)
    return clip(timeline, period.first, period.last) if period else timeline


def get_daily_rates(rates: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the valid rate per `currency_rk` and `on_date`, so facts can use an equi-join instead of a range join."""
    return explode_to_days(
        build_timeline(get_rate_versions(rates), "currency_rk", Period.spanning(days)),
        days,
        "on_date",
    )


def with_account(
    daily_facts: DataFrame, accounts: DataFrame, days: Sequence[date], *attributes: str
) -> DataFrame:
    """Add account attributes to facts with one row per `account_rk` and `on_date`, a grain that rules out hot keys."""
    timeline = build_account_timeline(accounts, Period.spanning(days), *attributes)
    return join_versions(daily_facts, timeline, "account_rk", "on_date")


def with_rate(facts: DataFrame, rates: DataFrame, days: Sequence[date]) -> DataFrame:
    """Add `reduced_cource`, the stored rate for the facts' `currency_rk` and `on_date`; null if there is none."""
    return facts.join(get_daily_rates(rates, days), ["currency_rk", "on_date"], "left")


class PostingLookups:
    """Posting-level lookups that salt hot account keys to mitigate skew.

    `side` is "debet" or "credit" and prefixes the added columns. `df` holds the postings or rows derived from them.
    Hot accounts for the side are detected automatically unless passed as `hot`.
    """

    def __init__(self, postings: DataFrame, accounts: DataFrame) -> None:
        self._postings = postings
        self._accounts = accounts
        self._days = collect_distinct_dates(postings, "oper_date")

    def with_account(
        self, df: DataFrame, side: str, *attributes: str, hot: HotKeys | None = None
    ) -> DataFrame:
        """Add attributes from the account version valid on `oper_date`; null if there is none."""
        join_key = f"{side}_account_rk"
        timeline = build_account_timeline(
            self._accounts, Period.spanning(self._days), *attributes
        )
        prefixed_timeline = timeline.withColumnsRenamed(
            {name: f"{side}_{name}" for name in ("account_rk", *attributes)}
        )
        hot = find_hot_keys(self._postings, join_key) if hot is None else hot
        return join_versions(df, prefixed_timeline, join_key, "oper_date", hot=hot)

    def with_rate(
        self,
        df: DataFrame,
        side: str,
        rates: DataFrame,
        *attributes: str,
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Add `<side>_rate`, along with the account's currency and any additional attributes."""
        column_mapping = {
            "currency_rk": f"{side}_currency_rk",
            "on_date": "oper_date",
            "reduced_cource": f"{side}_rate",
        }
        daily_rates = get_daily_rates(rates, self._days).withColumnsRenamed(
            column_mapping
        )
        with_currency = self.with_account(df, side, "currency_rk", *attributes, hot=hot)
        return with_currency.join(
            daily_rates, [f"{side}_currency_rk", "oper_date"], "left"
        )
