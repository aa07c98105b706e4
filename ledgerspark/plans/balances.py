"""Daily closing balances and the reports derived from them.

Balances follow a recurrence: an account with a valid version closes at the previous day's balance plus its signed
turnover, treating nulls as 0. A balance therefore resets to 0 after a day with no version or an unknown account type.
The rouble balance accumulates rouble turnover and is never revalued.
"""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lag,
    last,
    last_day,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from ledgerspark.functions.accounts import (
    ASSET,
    LIABILITY,
    has_known_type,
    is_rouble,
    signed_movement,
)
from ledgerspark.functions.dates import (
    ONE_DAY,
    Period,
    day_count,
    explode_date_range,
    month_start,
)
from ledgerspark.functions.money import in_roubles, zero_if_null, to_money
from ledgerspark.operators.history import (
    VALID_FROM,
    VALID_TO,
    clip,
    compute_daily_totals,
    get_versions_as_of,
    join_versions,
    merge_intervals,
    filter_valid_at,
)
from ledgerspark.operators.merge import union_all
from ledgerspark.operators.skew import repartition_by_key
from ledgerspark.plans.lookups import (
    build_account_timeline,
    account_versions,
    get_rate_versions,
)
from ledgerspark.schema import TOTAL

# Maps each balance column to the net debit (debits minus credits) column that updates it.
BALANCE_DELTA_COLUMNS = {"balance_out": "net_debit", "balance_out_rub": "net_debit_rub"}
AGING_BUCKET_DAYS = (7, 30, 60)


def extend_to_last_snapshot(snapshots: DataFrame, period: Period) -> Period:
    """Extend a period back to the day after the latest prior snapshot, so balances can be rolled forward from it.

    The search stops at the previous year end: a year opens from that snapshot only, with missing balances as 0.
    """
    lookback_period = Period(period.first.replace(month=1, day=1) - ONE_DAY, period.eve)
    if lookback_period.first == lookback_period.last:
        return period
    (latest_date,) = (
        snapshots.filter(lookback_period.holds("on_date"))
        .select(F.max("on_date"))
        .first()
    )
    return Period((latest_date or lookback_period.first) + ONE_DAY, period.last)


def compute_opening_balances(
    snapshots: DataFrame, accounts: DataFrame, rates: DataFrame, day: date
) -> DataFrame:
    """Convert the snapshot for `day` to balance mart rows.

    The currency comes from the account version valid on that day, not from the snapshot, so accounts that are
    unknown or open later are converted at rate 1.
    """
    return (
        snapshots.filter(col("on_date") == day)
        .drop("currency_rk")
        .join(
            get_versions_as_of(
                account_versions(accounts, "currency_rk"), "account_rk", day
            ),
            "account_rk",
            "left",
        )
        .join(
            get_versions_as_of(get_rate_versions(rates), "currency_rk", day),
            "currency_rk",
            "left",
        )
        .select(
            "on_date",
            "account_rk",
            "balance_out",
            to_money(in_roubles("balance_out")).alias("balance_out_rub"),
        )
    )


def find_unconverted_openings(
    snapshots: DataFrame, accounts: DataFrame, rates: DataFrame, day: date
) -> DataFrame:
    """Find balances that `compute_opening_balances` converts at rate 1 although the snapshot's currency has a rate."""
    rates_as_of = get_versions_as_of(get_rate_versions(rates), "currency_rk", day)
    unconverted = (
        snapshots.filter(col("on_date") == day)
        .join(
            filter_valid_at(account_versions(accounts), day), "account_rk", "left_anti"
        )
        .join(rates_as_of, "currency_rk")
        .withColumn(
            "understated_rub", to_money(in_roubles("balance_out") - col("balance_out"))
        )
    )
    columns = [
        "on_date",
        "account_rk",
        "currency_rk",
        "balance_out",
        "reduced_cource",
        "understated_rub",
    ]
    return unconverted.filter(col("understated_rub") != 0).select(*columns)


def compute_net_debits(turnover: DataFrame) -> DataFrame:
    """Compute debits minus credits per account and day, in account currency and roubles, treating nulls as 0."""
    return turnover.select(
        "account_rk",
        "on_date",
        (zero_if_null("debet_amount") - zero_if_null("credit_amount")).alias(
            "net_debit"
        ),
        (zero_if_null("debet_amount_rub") - zero_if_null("credit_amount_rub")).alias(
            "net_debit_rub"
        ),
    )


def roll_forward_one_day(
    balances: DataFrame, turnover: DataFrame, accounts: DataFrame, day: date
) -> DataFrame:
    """Compute the closing balances for `day` by applying its turnover to the previous day's balances."""
    prev_balances = balances.filter(col("on_date") == Period.of_day(day).eve).drop(
        "on_date"
    )
    net_debits = compute_net_debits(turnover.filter(col("on_date") == day)).drop(
        "on_date"
    )
    closing_exprs = (
        to_money(zero_if_null(name) + signed_movement(zero_if_null(delta_col))).alias(
            name
        )
        for name, delta_col in BALANCE_DELTA_COLUMNS.items()
    )
    return (
        get_versions_as_of(account_versions(accounts, "char_type"), "account_rk", day)
        .join(prev_balances, "account_rk", "left")
        .join(net_debits, "account_rk", "left")
        .select(lit(day).alias("on_date"), "account_rk", *closing_exprs)
    )


def build_balance_timeline(
    accounts: DataFrame, period: Period, *attributes: str
) -> DataFrame:
    """Build the period's account timeline with `chain_start`, the first day of each uninterrupted carry-forward."""
    account_window = Window.partitionBy("account_rk").orderBy(VALID_FROM)
    expected_start = lag(when(has_known_type(), date_add(VALID_TO, 1))).over(
        account_window
    )
    return (
        build_account_timeline(accounts, period, "char_type", *attributes)
        .withColumn(
            "chain_start",
            when(~expected_start.eqNullSafe(col(VALID_FROM)), col(VALID_FROM)),
        )
        .withColumn("chain_start", F.max("chain_start").over(account_window))
    )


def compute_balance_spans(
    balances: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    period: Period,
    *attributes: str,
) -> DataFrame:
    """Compute the period's balances in one pass, as date spans over which an account's balances and version are fixed.

    `balances` supplies the day before the period. Opening balances, version changes and turnover are unioned into
    one event sequence per account, and a running sum per `chain_start` gives the balance between consecutive events.
    Days without activity add no rows, and an account has at most three events per day regardless of posting volume.
    """
    version = struct(VALID_TO, "chain_start", "char_type", *attributes).alias("version")
    timeline = build_balance_timeline(accounts, period, *attributes)
    version_changes = timeline.select(
        "account_rk", col(VALID_FROM).alias("on_date"), version
    )
    openings = balances.filter(col("on_date") == period.eve).withColumn(
        "on_date", lit(period.first)
    )
    events = union_all(
        [
            version_changes,
            openings,
            compute_net_debits(turnover.filter(period.holds("on_date"))),
        ]
    )

    # Both windows use the default RANGE frame, which includes all events of the current day regardless of order.
    account_window = Window.partitionBy("account_rk").orderBy("on_date")
    chain_window = Window.partitionBy("account_rk", "chain_start").orderBy("on_date")
    valid_events = (
        repartition_by_key(events, "account_rk")
        .withColumn("version", last("version", ignorenulls=True).over(account_window))
        .select("*", "version.*")
        .filter(col("on_date") <= col(VALID_TO))
    )
    running_balances = {
        name: zero_if_null(
            F.sum(coalesce(name, signed_movement(col(delta_col)))).over(chain_window)
        )
        for name, delta_col in BALANCE_DELTA_COLUMNS.items()
    }
    spans = valid_events.select(
        "account_rk",
        col("on_date").alias(VALID_FROM),
        least(date_sub(lead("on_date").over(chain_window), 1), VALID_TO).alias(
            VALID_TO
        ),
        *(
            when(has_known_type(), to_money(balance)).alias(name)
            for name, balance in running_balances.items()
        ),
        "char_type",
        *attributes,
    )
    return spans.filter(col(VALID_FROM) <= col(VALID_TO))


def compute_closing_deltas(
    changes: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Sum the effect of net debit changes on each account's final balance, ignoring those before its last reset."""
    last_chain_start = F.max("chain_start").over(Window.partitionBy("account_rk"))
    timeline = build_balance_timeline(accounts, period).withColumn(
        "is_last", col("chain_start") == last_chain_start
    )
    applicable_changes = join_versions(
        changes, timeline.filter("is_last"), "account_rk", "on_date", "inner"
    )
    delta_exprs = (
        to_money(F.sum(signed_movement(col(delta_col)))).alias(delta_col)
        for delta_col in BALANCE_DELTA_COLUMNS.values()
    )
    return applicable_changes.groupBy("account_rk").agg(*delta_exprs)


def explode_daily_balances(spans: DataFrame) -> DataFrame:
    """Explode spans into balance mart rows, one per account and day."""
    return spans.select(
        explode_date_range(VALID_FROM, VALID_TO).alias("on_date"),
        "account_rk",
        *BALANCE_DELTA_COLUMNS,
    )


def get_balances_as_of(spans: DataFrame, day: date) -> DataFrame:
    """Return the balance mart rows for a single day."""
    return filter_valid_at(spans, day).select(
        lit(day).alias("on_date"), "account_rk", *BALANCE_DELTA_COLUMNS
    )


def compute_average_balances(spans: DataFrame) -> DataFrame:
    """Compute each account's monthly average, minimum and maximum rouble balance over the days that have a balance."""
    months = sequence(month_start(VALID_FROM), VALID_TO, expr("interval 1 month"))
    monthly_spans = spans.filter(has_known_type()).withColumn(
        "month_start", explode(months)
    )
    span_days = day_count(VALID_FROM, VALID_TO)
    # Precision is sized for 31 days. With wider operands, Spark would reduce the quotient's scale below eight.
    weighted_sum = F.sum(col("balance_out_rub") * span_days.cast("int")).cast(
        "decimal(25,8)"
    )
    average = weighted_sum / F.sum(span_days).cast("decimal(2,0)")
    return (
        clip(monthly_spans, col("month_start"), last_day("month_start"))
        .groupBy("account_rk", "month_start")
        .agg(
            F.sum(span_days).alias("day_count"),
            to_money(average).alias("average_rub"),
            F.min("balance_out_rub").alias("lowest_rub"),
            F.max("balance_out_rub").alias("highest_rub"),
        )
    )


def find_negative_balance_periods(spans: DataFrame) -> DataFrame:
    """Find periods of consecutive days with a negative balance in the account's own currency."""
    overdrawn = spans.filter(col("balance_out") < 0)
    negative_periods = merge_intervals(
        overdrawn, ["account_rk"], F.min("balance_out").alias("lowest_balance")
    )
    return negative_periods.select(
        "account_rk",
        col(VALID_FROM).alias("first_date"),
        col(VALID_TO).alias("last_date"),
        day_count(VALID_FROM, VALID_TO).alias("day_count"),
        "lowest_balance",
    )


def dropped_balances(spans: DataFrame, period: Period) -> DataFrame:
    """Find non-zero balances that drop out of the ledger because they are not carried forward to the next day."""
    account_window = Window.partitionBy("account_rk").orderBy(VALID_FROM)
    is_valid_next_day = (
        lead(VALID_FROM).over(account_window).eqNullSafe(date_add(VALID_TO, 1))
    )
    reason = when(~is_valid_next_day, "out_of_force").when(
        ~lead(has_known_type()).over(account_window), "unknown_type"
    )
    span_ends = spans.select(
        "account_rk",
        col(VALID_TO).alias("last_date"),
        reason.alias("reason"),
        *BALANCE_DELTA_COLUMNS,
    )
    dropped = span_ends.filter(
        "reason is not null and (balance_out != 0 or balance_out_rub != 0)"
    )
    return dropped.filter(col("last_date") < period.last)


def compute_balance_aging(
    spans: DataFrame, turnover: DataFrame, day: date
) -> DataFrame:
    """Split each positive balance on `day` into aging buckets, assuming first in, first out (FIFO).

    Under FIFO the balance consists of the latest inflows, so the amount below a given age is the lesser of the balance
    and the inflows since then. Inflows are an asset's debits or a liability's credits, on days with a positive sum.
    """
    age = datediff(lit(day), "on_date")

    def sum_cumulative_inflows(amount_col: str) -> Column:
        return array(
            *(
                F.sum(when((age < days) & (col(amount_col) > 0), col(amount_col)))
                for days in AGING_BUCKET_DAYS
            )
        )

    recent_by_account = turnover.filter(
        age.between(0, AGING_BUCKET_DAYS[-1] - 1)
    ).groupBy("account_rk")
    inflow_totals = recent_by_account.agg(
        sum_cumulative_inflows("debet_amount").alias("debits"),
        sum_cumulative_inflows("credit_amount").alias("credits"),
    )
    inflows = when(col("char_type") == ASSET, col("debits")).otherwise(col("credits"))
    cumulative_amounts = [
        least("balance_out", zero_if_null(inflows[index]))
        for index in range(len(AGING_BUCKET_DAYS))
    ]
    bucket_amounts = (
        to_money(upper - lower)
        for lower, upper in pairwise([lit(0), *cumulative_amounts, col("balance_out")])
    )
    bucket_names = [
        *(
            f"days_{lower}_{upper - 1}"
            for lower, upper in pairwise((0, *AGING_BUCKET_DAYS))
        ),
        "older",
    ]
    positive_balances = (
        filter_valid_at(spans, day)
        .filter(col("balance_out") > 0)
        .join(inflow_totals, "account_rk", "left")
    )
    return positive_balances.select(
        "account_rk",
        "balance_out",
        *(amount.alias(name) for amount, name in zip(bucket_amounts, bucket_names)),
    )


def compute_currency_positions(spans: DataFrame) -> DataFrame:
    """Compute assets, liabilities and net position per day and currency. `spans` must include `currency_rk`."""
    balance = col("balance_out")
    amounts = {
        "assets": when(col("char_type") == ASSET, balance),
        "liabilities": when(col("char_type") == LIABILITY, balance),
        "net_position": signed_movement(balance),
    }
    positions = compute_daily_totals(
        spans.filter(has_known_type()),
        ["currency_rk"],
        {"account_count": lit(1), **amounts},
    )
    return positions.withColumns({name: col(name).cast(TOTAL) for name in amounts})


def revalue_balances(spans: DataFrame, rates: DataFrame, day: date) -> DataFrame:
    """Revalue foreign-currency balances at the day's rate and compare them with their booked rouble value.

    The revalued amount is null if the rate is missing. `spans` must include `currency_rk` and `currency_code`.
    """
    foreign_balances = filter_valid_at(spans, day).filter(
        has_known_type() & ~is_rouble()
    )
    with_rates = foreign_balances.join(
        get_versions_as_of(get_rate_versions(rates), "currency_rk", day),
        "currency_rk",
        "left",
    )
    revalued = to_money(col("balance_out") * col("reduced_cource"))
    return with_rates.select(
        "account_rk",
        "currency_rk",
        "balance_out",
        col("balance_out_rub").alias("booked_rub"),
        "reduced_cource",
        revalued.alias("revalued_rub"),
        to_money(revalued - col("balance_out_rub")).alias("difference_rub"),
    )


def diff_balances(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the account-days that differ between two versions of the balance mart, with old and new balances."""

    def prefix_balance_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in BALANCE_DELTA_COLUMNS}
        )

    joined = prefix_balance_columns(old, "old").join(
        prefix_balance_columns(new, "new"), ["on_date", "account_rk"], "full"
    )
    changed = joined.filter(
        "not (old_balance_out <=> new_balance_out and old_balance_out_rub <=> new_balance_out_rub)"
    )
    balance_columns = (
        f"{prefix}_{name}"
        for name in BALANCE_DELTA_COLUMNS
        for prefix in ("old", "new")
    )
    return changed.select("on_date", "account_rk", *balance_columns)
