"""Aggregate postings into daily account turnover and build the turnover reports.

Postings are aggregated by account and day before any join. Map-side partial aggregation limits skew, so even an
account with a third of all postings enters the joins as one row per day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    row_number,
    when,
)

from ledgerspark.functions.accounts import is_rouble
from ledgerspark.functions.dates import month_start, is_in_dates
from ledgerspark.functions.money import (
    rate_or_default,
    in_roubles,
    zero_if_null,
    to_money,
    total,
)
from ledgerspark.operators.checks import collect_distinct_dates
from ledgerspark.operators.skew import HotKeys, repartition_by_key, find_hot_keys
from ledgerspark.plans.lookups import get_daily_rates, with_account, with_rate
from ledgerspark.scratch import materialize

DEBIT = "D"
CREDIT = "C"


def posting_legs(postings: DataFrame) -> DataFrame:
    """Explode each posting into one leg per `side` with `account_rk`, `counter_account_rk` and `amount` in one scan."""
    # Exploding only `side` and deriving the other values afterwards lets Spark prune unused columns.
    legs = postings.withColumn("side", explode(lit([DEBIT, CREDIT]))).selectExpr(
        "*",
        f"if(side = '{DEBIT}', debet_account_rk, credit_account_rk) as account_rk",
        f"if(side = '{DEBIT}', credit_account_rk, debet_account_rk) as counter_account_rk",
        f"if(side = '{DEBIT}', debet_amount, credit_amount) as amount",
    )
    return legs.drop(
        "debet_account_rk", "credit_account_rk", "debet_amount", "credit_amount"
    )


def amount_for_side(side: str) -> Column:
    """Return the leg's amount if it is on the given side, otherwise 0."""
    return when(col("side") == side, col("amount")).otherwise(0)


def find_hot_accounts(postings: DataFrame) -> HotKeys:
    """Find skewed accounts with too many legs for one task, counting debits and credits together."""
    return find_hot_keys(posting_legs(postings), "account_rk")


def compute_daily_sums(
    postings: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Sum credits and debits and count legs per `on_date` and account. A sum is null if all its inputs are null.

    Most accounts have few legs per day, so map-side aggregation barely reduces the row count. Given `hot_keys` from
    `find_hot_accounts`, only those accounts are aggregated before the shuffle. Other legs are repartitioned by account
    first. The result stays partitioned by account, so the join with accounts needs no further shuffle.
    """
    legs = posting_legs(postings)
    if hot_keys is None:
        return _sum_legs(legs)
    if not hot_keys:
        return _sum_legs(repartition_by_key(legs, "account_rk"))
    non_skewed_sums = _sum_legs(
        repartition_by_key(legs.filter(~hot_keys.match()), "account_rk")
    )
    return non_skewed_sums.unionByName(
        repartition_by_key(_sum_legs(legs.filter(hot_keys.match())), "account_rk")
    )


def _sum_legs(legs: DataFrame) -> DataFrame:
    return legs.groupBy(col("oper_date").alias("on_date"), "account_rk").agg(
        F.sum(amount_for_side(CREDIT)).alias("credit_amount"),
        F.sum(amount_for_side(DEBIT)).alias("debet_amount"),
        count("*").alias("leg_count"),
    )


def convert_sums_to_roubles(
    sums: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    days: Sequence[date],
    *attributes: str,
) -> DataFrame:
    """Add rouble equivalents and the requested account attributes to daily sums, rounding each sum once."""
    enriched = with_rate(
        with_account(_cast_to_money(sums), accounts, days, "currency_rk", *attributes),
        rates,
        days,
    )
    return enriched.select(
        "on_date",
        "account_rk",
        "credit_amount",
        to_money(in_roubles("credit_amount")).alias("credit_amount_rub"),
        "debet_amount",
        to_money(in_roubles("debet_amount")).alias("debet_amount_rub"),
        *attributes,
    )


def _cast_to_money(sums: DataFrame) -> DataFrame:
    """Cast sums back to the money type, as Spark would lose scale when multiplying a wider decimal by a rate."""
    return sums.withColumns(
        {name: to_money(col(name)) for name in sums.columns if name.endswith("_amount")}
    )


def compute_account_turnover(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compute turnover mart rows. All posting dates must be in `days`. Unknown accounts are converted at rate 1."""
    return convert_sums_to_roubles(compute_daily_sums(postings), accounts, rates, days)


def compute_turnover_deltas(
    sums: DataFrame, accounts: DataFrame, rates: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compute the net debit delta between daily sums and their `old_` values, in account currency and in roubles."""
    enriched = with_rate(
        with_account(_cast_to_money(sums), accounts, days, "currency_rk"), rates, days
    )

    def compute_delta(get_amount: Callable[[str], Column]) -> Column:
        columns = ("debet_amount", "credit_amount")
        debit, credit = (
            zero_if_null(get_amount(name)) - zero_if_null(get_amount(f"old_{name}"))
            for name in columns
        )
        return debit - credit

    return enriched.select(
        "account_rk",
        "on_date",
        compute_delta(col).alias("net_debit"),
        compute_delta(in_roubles).alias("net_debit_rub"),
    )


def find_top_accounts(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` accounts by rouble turnover per month and ledger account, with the ledger account's total."""
    days = collect_distinct_dates(postings, "oper_date")
    daily = convert_sums_to_roubles(
        compute_daily_sums(postings), accounts, rates, days, "ledger_account"
    )
    group_key = ["month_start", "ledger_account"]
    monthly = materialize(
        daily.filter(col("ledger_account").isNotNull())
        .groupBy(
            month_start("on_date").alias("month_start"), "ledger_account", "account_rk"
        )
        .agg(
            total(
                zero_if_null("debet_amount_rub") + zero_if_null("credit_amount_rub")
            ).alias("turnover_rub")
        )
    )
    # Spark also applies the rank limit map-side, so a large ledger account shuffles only its top-N candidates.
    rank = row_number().over(
        Window.partitionBy(*group_key).orderBy(desc("turnover_rub"), "account_rk")
    )
    ranked = monthly.select(
        *group_key, rank.alias("place"), "account_rk", "turnover_rub"
    )
    top_accounts = ranked.filter(col("place") <= top_n)
    return top_accounts.join(
        monthly.groupBy(*group_key).agg(
            total("turnover_rub").alias("ledger_turnover_rub")
        ),
        group_key,
    )


def find_rate_fallbacks(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return foreign-currency turnover per day and currency where a missing rate makes the mart fall back to rate 1."""
    days = collect_distinct_dates(postings, "oper_date")
    currency_totals = (
        with_account(
            compute_daily_sums(postings), accounts, days, "currency_rk", "currency_code"
        )
        .filter(~is_rouble())
        .groupBy("on_date", "currency_rk")
        .agg(
            count("*").alias("account_count"),
            total("debet_amount").alias("debet_amount"),
            total("credit_amount").alias("credit_amount"),
        )
    )
    daily_rates = get_daily_rates(rates, days).withColumn("has_version", lit(True))
    fallbacks = currency_totals.join(
        daily_rates, ["on_date", "currency_rk"], "left"
    ).filter(isnull("reduced_cource"))
    reason = (
        when(col("has_version"), "null_rate").otherwise("no_version").alias("reason")
    )
    return fallbacks.select(
        "on_date",
        "currency_rk",
        reason,
        "account_count",
        "debet_amount",
        "credit_amount",
    )


def compute_rate_correction_impact(
    postings: DataFrame, accounts: DataFrame, old_rates: DataFrame, new_rates: DataFrame
) -> DataFrame:
    """Return the account-days whose rouble turnover differs between two rate tables.

    The rates are compared first, so only postings on dates with a rate correction are aggregated.
    """
    posting_days = collect_distinct_dates(postings, "oper_date")
    join_key = ["currency_rk", "on_date"]
    old, new = (
        get_daily_rates(rates, posting_days).withColumnRenamed("reduced_cource", name)
        for name, rates in (("old_rate", old_rates), ("new_rate", new_rates))
    )
    effective_rates = {name: rate_or_default(name) for name in ("old_rate", "new_rate")}
    corrections = materialize(
        old.join(new, join_key, "full")
        .withColumns(effective_rates)
        .filter("old_rate != new_rate")
    )
    days = collect_distinct_dates(corrections, "on_date")
    sums = _cast_to_money(
        compute_daily_sums(postings.filter(is_in_dates("oper_date", days)))
    )

    def compute_delta(side: str) -> Column:
        amount = f"{side}_amount"
        return to_money(
            in_roubles(amount, "new_rate") - in_roubles(amount, "old_rate")
        ).alias(f"{side}_change_rub")

    return (
        with_account(sums, accounts, days, "currency_rk")
        .join(corrections, join_key)
        .select(
            "on_date",
            "account_rk",
            "old_rate",
            "new_rate",
            compute_delta("credit"),
            compute_delta("debet"),
        )
        .filter("credit_change_rub != 0 or debet_change_rub != 0")
    )
