"""Build the daily turnover and balance marts. Each job overwrites only the days it processes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from ledgerspark.functions.dates import ONE_DAY, Period, explode_date_range
from ledgerspark.functions.money import total
from ledgerspark.operators.checks import collect_distinct_dates
from ledgerspark.operators.merge import union_all
from ledgerspark.plans.balances import (
    roll_forward_one_day,
    compute_balance_spans,
    diff_balances,
    explode_daily_balances,
    compute_opening_balances,
    extend_to_last_snapshot,
)
from ledgerspark.plans.lookups import build_account_timeline
from ledgerspark.plans.turnover import compute_account_turnover
from ledgerspark.scratch import ScratchDir
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.tables import (
    ACCOUNTS,
    BALANCE_MART,
    POSTINGS,
    RATES,
    SNAPSHOTS,
    TURNOVER_MART,
)

# Returns the accounts or their timeline. It is called inside a logged run, so that its failures are logged too.
AccountReader = Callable[[], DataFrame]


def seed_balances(warehouse: Warehouse, day: date) -> None:
    """Seed the balance mart from the snapshot for `day`. Raise if a missing snapshot would erase stored balances."""
    with warehouse.log.run(BALANCE_MART.process_name, seed=day) as run:
        warehouse.create(BALANCE_MART)
        snapshot_df = warehouse.read(SNAPSHOTS, [day])
        is_stored = not warehouse.unfilled_days(BALANCE_MART, [day])
        if (
            is_stored
            and snapshot_df.isEmpty()
            and not warehouse.read(BALANCE_MART, [day]).isEmpty()
        ):
            raise ValueError(
                f"there is no snapshot of {day} to replace that day's stored balances with"
            )
        balances_df = compute_opening_balances(
            snapshot_df, warehouse.read(ACCOUNTS), warehouse.read(RATES), day
        )
        run.rows_loaded = warehouse.replace_days(BALANCE_MART, balances_df, [day])


def ensure_opening_balances(warehouse: Warehouse, period: Period) -> None:
    """Ensure that the balance mart contains the day before `period`.

    Computed balances for that day are reused, while seeded balances are reseeded because the snapshot may have been
    corrected. If neither is available, both marts are backfilled from the latest snapshot or stored day.
    """
    stored_days = warehouse.filled_days(BALANCE_MART)
    if {period.eve - ONE_DAY, period.eve} <= stored_days:
        return
    snapshot_day = extend_to_last_snapshot(warehouse.read(SNAPSHOTS), period).eve
    start_day = max([snapshot_day, *(day for day in stored_days if day <= period.eve)])
    if (
        start_day == snapshot_day
        and not {start_day - ONE_DAY, start_day} <= stored_days
    ):
        seed_balances(warehouse, start_day)
    if start_day < period.eve:
        backfill(warehouse, Period(start_day + ONE_DAY, period.eve))


def build_turnover_mart(
    warehouse: Warehouse, days: Sequence[date], received_before: datetime | None = None
) -> None:
    """Build the turnover mart for `days`, optionally using only postings received before a cutoff."""
    _build_turnover_mart(
        warehouse, days, partial(warehouse.read, ACCOUNTS), received_before
    )


def build_balance_mart_for_day(warehouse: Warehouse, day: date) -> None:
    """Roll the balance mart forward to `day` using the previous day's stored balances and the stored turnover."""
    period = Period.of_day(day)
    with warehouse.log.run(BALANCE_MART.process_name, period=period) as run:
        balances_df = roll_forward_one_day(
            *_read_balance_inputs(warehouse, period), warehouse.read(ACCOUNTS), day
        )
        run.rows_loaded = warehouse.replace_days(BALANCE_MART, balances_df, [day])


def build_balance_mart(warehouse: Warehouse, period: Period) -> None:
    """Build a period's balances in one Spark query. Equivalent to calling `build_balance_mart_for_day` for each day."""
    _build_balance_mart(warehouse, period, partial(warehouse.read, ACCOUNTS))


def build_daily_marts(
    warehouse: Warehouse, period: Period, received_before: datetime | None = None
) -> None:
    """Build both marts for a period, starting from the previous day's stored balances."""
    _build_daily_marts(warehouse, period.days(), period, received_before)


def backfill(warehouse: Warehouse, period: Period, days_per_step: int = 92) -> None:
    """Backfill a period's missing days in batches of `days_per_step`, so an interruption loses at most one batch.

    Opening balances are computed if the day before the period is missing. Existing turnover is kept. Balances are
    recomputed from the first day missing from either mart, because all later balances depend on that day.
    """
    if period.eve not in warehouse.filled_days(BALANCE_MART):
        ensure_opening_balances(warehouse, period)
    days_with_turnover = warehouse.filled_days(TURNOVER_MART)
    days_with_balances = warehouse.filled_days(BALANCE_MART)
    missing_days = [
        day
        for day in period.days()
        if day not in days_with_turnover or day not in days_with_balances
    ]
    remaining_days = Period(missing_days[0], period.last).days() if missing_days else []
    if days_with_balances.intersection(remaining_days):
        # Use a single batch: after an interruption between batches, stale later balances would look up to date.
        days_per_step = len(remaining_days)
    for offset in range(0, len(remaining_days), days_per_step):
        batch = remaining_days[offset : offset + days_per_step]
        _build_daily_marts(
            warehouse,
            [day for day in batch if day not in days_with_turnover],
            Period.spanning(batch),
        )


def apply_late_postings(
    warehouse: Warehouse, period: Period, cutoff: datetime
) -> DataFrame:
    """Apply late-arriving postings to marts built as of `cutoff` and return the changed balances.

    Turnover is recomputed only for days with a late posting, and balances from the earliest such day onwards.
    """
    late_days = collect_distinct_dates(
        warehouse.read(POSTINGS, period.days()).filter(_received_since(cutoff)),
        "oper_date",
    )
    affected_days = [day for day in period.days() if late_days and day >= late_days[0]]
    old_balances_df = warehouse.read(BALANCE_MART, affected_days)
    if late_days:
        _build_daily_marts(warehouse, late_days, Period.spanning(affected_days))
    return diff_balances(old_balances_df, warehouse.read(BALANCE_MART, affected_days))


def compute_control_totals(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return daily row counts and rouble totals of both stored marts for a period, including days with no rows."""
    days = period.days()
    dfs = [
        warehouse.spark.range(1).select(
            explode_date_range(lit(period.first), lit(period.last)).alias("on_date")
        ),
        warehouse.read(TURNOVER_MART, days).withColumn("in_turnover", lit(True)),
        warehouse.read(BALANCE_MART, days).withColumn("in_balances", lit(True)),
    ]
    sums = (
        total(name).alias(name)
        for name in ("debet_amount_rub", "credit_amount_rub", "balance_out_rub")
    )
    counts = (
        count("in_turnover").alias("turnover_rows"),
        count("in_balances").alias("balance_rows"),
    )
    return union_all(dfs).groupBy("on_date").agg(*counts, *sums)


def read_turnover(warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
    """Read the stored turnover for `days`. Raise if a day was never computed, rather than treating it as zero."""
    missing_days = warehouse.unfilled_days(TURNOVER_MART, days)
    if missing_days and warehouse.progress(TURNOVER_MART):
        # The streaming job skips days with no input, so only days with postings in the ledger count as missing.
        missing_days = (
            collect_distinct_dates(warehouse.read(POSTINGS, missing_days), "oper_date")
            if warehouse.exists(POSTINGS)
            else []
        )
    warehouse.require_days(TURNOVER_MART, missing_days)
    return warehouse.read(TURNOVER_MART, days)


def _build_daily_marts(
    warehouse: Warehouse,
    turnover_days: Sequence[date],
    period: Period,
    received_before: datetime | None = None,
) -> None:
    """Build turnover for `turnover_days`, then balances for the whole period, computing the account timeline once."""
    with ScratchDir(warehouse.spark) as scratch:

        @cache
        def get_account_timeline() -> DataFrame:
            return scratch.save(
                build_account_timeline(
                    warehouse.read(ACCOUNTS), period, "currency_rk", "char_type"
                )
            )

        if turnover_days:
            _build_turnover_mart(
                warehouse, turnover_days, get_account_timeline, received_before
            )
        _build_balance_mart(warehouse, period, get_account_timeline)


def _build_turnover_mart(
    warehouse: Warehouse,
    days: Sequence[date],
    read_accounts: AccountReader,
    received_before: datetime | None,
) -> None:
    with warehouse.log.run(
        TURNOVER_MART.process_name, period=Period.spanning(days), days=len(days)
    ) as run:
        postings_df = warehouse.read(POSTINGS, days)
        if received_before:
            postings_df = postings_df.filter(~_received_since(received_before))
        turnover_df = compute_account_turnover(
            postings_df, read_accounts(), warehouse.read(RATES), days
        )
        run.rows_loaded = warehouse.replace_days(TURNOVER_MART, turnover_df, days)


def _build_balance_mart(
    warehouse: Warehouse, period: Period, read_accounts: AccountReader
) -> None:
    with warehouse.log.run(BALANCE_MART.process_name, period=period) as run:
        balances_df = explode_daily_balances(
            compute_balance_spans(
                *_read_balance_inputs(warehouse, period), read_accounts(), period
            )
        )
        run.rows_loaded = warehouse.replace_days(
            BALANCE_MART, balances_df, period.days()
        )


def _read_balance_inputs(
    warehouse: Warehouse, period: Period
) -> tuple[DataFrame, DataFrame]:
    warehouse.require_days(BALANCE_MART, [period.eve])
    return warehouse.read(BALANCE_MART, [period.eve]), read_turnover(
        warehouse, period.days()
    )


def _received_since(cutoff: datetime) -> Column:
    """Match postings received at or after `cutoff`. A null `received_at` is treated as earlier than any cutoff."""
    return coalesce(
        col("received_at") >= lit(cutoff.isoformat()).cast("timestamp_ntz"), lit(False)
    )
