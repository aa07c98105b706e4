"""Incrementally detect balance continuity breaks as daily balances arrive out of order."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions.dates import month_start
from ledgerspark.operators.checks import collect_distinct_dates
from ledgerspark.operators.dedup import keep_last
from ledgerspark.operators.merge import anti_join, semi_join
from ledgerspark.operators.sequence import build_sort_key
from ledgerspark.operators.skew import find_hot_keys
from ledgerspark.plans.continuity import (
    ROW_ORDER,
    find_continuity_breaks,
    build_account_window,
)
from ledgerspark.scratch import ScratchDir
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.streaming.batches import StreamSource, MicroBatch, start_stream
from ledgerspark.streaming.state import RECEIVED_BALANCES, MONTH_END_BALANCES
from ledgerspark.tables import CURRENT_BREAKS, DAILY_BALANCES

# Matches rows that sort at or after their account's `first_new_day`. Null dates sort last.
NEEDS_RECHECK = "effective_date is null or effective_date >= first_new_day"


def keep_breaks_current(warehouse: Warehouse, arrivals: StreamSource) -> StreamingQuery:
    """Insert and retract breaks in `audit.current_breaks` to keep it consistent with all balances received so far.

    A late row can fall between two existing rows, so each account in the batch is rechecked from its earliest new
    date. Only the last row before that date is needed, as the predecessor. Balances and breaks are partitioned by
    month; for months before the batch's earliest month, only each account's month-end row is read.
    """
    for table in (RECEIVED_BALANCES, MONTH_END_BALANCES, CURRENT_BREAKS):
        warehouse.create(table)

    def process_batch(batch: MicroBatch) -> int:
        batch_df = _with_month(batch.rows)
        batch_months = collect_distinct_dates(batch_df, "month")
        if not batch_months:
            return 0
        if batch.is_new_to(warehouse, RECEIVED_BALANCES):
            warehouse.append(RECEIVED_BALANCES, batch_df, batch.progress)

        def merge_month_ends(existing_df: DataFrame) -> DataFrame:
            return keep_last(
                existing_df.unionByName(batch_df),
                MONTH_END_BALANCES.key,
                build_sort_key(ROW_ORDER),
            )

        account_months_df = batch_df.select(*MONTH_END_BALANCES.key).distinct()
        warehouse.rewrite_matching(
            MONTH_END_BALANCES, account_months_df, merge_month_ends, batch_months
        )

        stored_months = warehouse.filled_days(MONTH_END_BALANCES)
        recheck_months = {month for month in stored_months if month >= batch_months[0]}
        prior_month_ends_df = warehouse.read(
            MONTH_END_BALANCES, stored_months - recheck_months
        )
        history_df = warehouse.read(RECEIVED_BALANCES, recheck_months).unionByName(
            prior_month_ends_df
        )
        with ScratchDir(warehouse.spark) as scratch:
            start_dates_df = scratch.save(
                batch_df.groupBy("account_rk").agg(
                    F.min("effective_date").alias("first_new_day")
                )
            )
            recheck = _make_recheck_fn(history_df, start_dates_df, scratch)
            return warehouse.rewrite_matching(
                CURRENT_BREAKS,
                start_dates_df.select("account_rk"),
                recheck,
                recheck_months,
            )

    return start_stream(
        warehouse,
        "continuity",
        arrivals.read(warehouse.spark, DAILY_BALANCES),
        arrivals,
        process_batch,
    )


def _with_month(df: DataFrame) -> DataFrame:
    """Add the `month` partition column. Null dates sort last, so they go to a sentinel `date.max` partition."""
    return df.withColumn(
        "month", coalesce(month_start("effective_date"), lit(date.max))
    )


def _make_recheck_fn(
    history_df: DataFrame, start_dates_df: DataFrame, scratch: ScratchDir
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that replaces stored breaks in each account's recheck range with recomputed ones."""
    hot_keys = find_hot_keys(history_df, "account_rk")
    needs_recheck = expr(NEEDS_RECHECK)
    prior_df = semi_join(
        history_df, start_dates_df, hot_keys, ~needs_recheck.eqNullSafe(True)
    )
    predecessors_df = keep_last(prior_df, ["account_rk"], build_sort_key(ROW_ORDER))
    recheck_df = scratch.save(
        predecessors_df.unionByName(
            semi_join(history_df, start_dates_df, hot_keys, needs_recheck)
        )
    )
    new_breaks_df = _with_month(
        find_continuity_breaks(build_account_window(recheck_df, scratch))
    )
    return lambda breaks_df: anti_join(
        breaks_df, start_dates_df, hot_keys, needs_recheck
    ).unionByName(new_breaks_df)
