"""Streaming jobs over incoming postings. Results are independent of arrival order, batch size and restarts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions.dates import Period, hour_start
from ledgerspark.functions.money import zero_if_null
from ledgerspark.operators.checks import collect_distinct_dates
from ledgerspark.operators.conform import empty_table
from ledgerspark.operators.merge import anti_join, semi_join, update_from
from ledgerspark.plans.balances import (
    BALANCE_DELTA_COLUMNS,
    compute_balance_spans,
    get_balances_as_of,
    compute_closing_deltas,
    compute_opening_balances,
    extend_to_last_snapshot,
)
from ledgerspark.plans.turnover import (
    convert_sums_to_roubles,
    compute_daily_sums,
    find_hot_accounts,
    compute_turnover_deltas,
)
from ledgerspark.schema import Table
from ledgerspark.scratch import ScratchDir
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.streaming.batches import StreamSource, MicroBatch, start_stream
from ledgerspark.streaming.state import APPLIED_DAILY_SUMS
from ledgerspark.tables import (
    ACCOUNTS,
    CURRENT_BALANCES,
    DISTINCT_POSTINGS,
    HOURLY_ARRIVALS,
    POSTINGS,
    RATES,
    SNAPSHOTS,
    TURNOVER_MART,
)

AMOUNT_COLUMNS = ("credit_amount", "debet_amount")


def keep_turnover_current(
    warehouse: Warehouse, arrivals: StreamSource
) -> StreamingQuery:
    """Add incoming postings to the turnover mart. Updated totals are reconverted, so each is rounded only once."""
    warehouse.create(TURNOVER_MART)

    def process_batch(batch: MicroBatch) -> int:
        if not batch.is_new_to(warehouse, TURNOVER_MART):
            return 0
        days = collect_distinct_dates(batch.rows, "oper_date")
        with ScratchDir(warehouse.spark) as scratch:
            daily_sums = _accumulate_daily_sums(
                warehouse.read(TURNOVER_MART, days), batch
            )
            turnover = scratch.save(
                convert_sums_to_roubles(
                    daily_sums, warehouse.read(ACCOUNTS), warehouse.read(RATES), days
                )
            )
            return _store(warehouse, TURNOVER_MART, turnover, days, batch)

    return start_stream(
        warehouse,
        "turnover",
        arrivals.read(warehouse.spark, POSTINGS),
        arrivals,
        process_batch,
    )


def keep_balances_current(
    warehouse: Warehouse, arrivals: StreamSource, period: Period
) -> StreamingQuery:
    """Maintain each account's closing balance for the period in `dm.current_balances`.

    The table is initialised with no postings applied. Each micro-batch then applies the turnover deltas for its dates,
    without reading any other date. This assumes accounts and rates do not change for the lifetime of the stream. If
    there is no snapshot for the day before the period, postings since the last snapshot are included too.
    """
    period = extend_to_last_snapshot(warehouse.read(SNAPSHOTS), period)
    accounts = warehouse.read(ACCOUNTS)
    rates = warehouse.read(RATES)
    _init_current_balances(warehouse, period)

    def process_batch(batch: MicroBatch) -> int:
        days = collect_distinct_dates(batch.rows, "oper_date")
        if not days or not batch.is_new_to(warehouse, APPLIED_DAILY_SUMS):
            return 0
        with ScratchDir(warehouse.spark) as scratch:
            daily_sums = scratch.save(
                _accumulate_daily_sums(warehouse.read(APPLIED_DAILY_SUMS, days), batch)
            )
            # Write balances first: if the stream stops between the writes, a replay can recompute from the old sums.
            if batch.is_new_to(warehouse, CURRENT_BALANCES):
                changes = compute_closing_deltas(
                    compute_turnover_deltas(daily_sums, accounts, rates, days),
                    accounts,
                    period,
                )
                _apply_balance_deltas(warehouse, scratch.save(changes), batch)
            return _store(
                warehouse,
                APPLIED_DAILY_SUMS,
                daily_sums.select(*APPLIED_DAILY_SUMS.columns),
                days,
                batch,
            )

    postings = arrivals.read(warehouse.spark, POSTINGS).filter(
        period.holds("oper_date")
    )
    return start_stream(warehouse, "balances", postings, arrivals, process_batch)


def _init_current_balances(warehouse: Warehouse, period: Period) -> None:
    """Initialise the table and record its period on the first run. On restart, check that the period matches."""
    bounds = {
        "first_day": period.first.toordinal(),
        "last_day": period.last.toordinal(),
    }
    if progress := warehouse.progress(CURRENT_BALANCES):
        if not bounds.items() <= progress.items():
            raise ValueError(
                f"{CURRENT_BALANCES.name} was started for another period than {period}"
            )
        return
    warehouse.create(APPLIED_DAILY_SUMS)
    accounts = warehouse.read(ACCOUNTS)
    opening_balances = compute_opening_balances(
        warehouse.read(SNAPSHOTS, [period.eve]),
        accounts,
        warehouse.read(RATES),
        period.eve,
    )
    spans = compute_balance_spans(
        opening_balances, empty_table(warehouse.spark, TURNOVER_MART), accounts, period
    )
    warehouse.replace(
        CURRENT_BALANCES, get_balances_as_of(spans, period.last).drop("on_date"), bounds
    )


def _apply_balance_deltas(
    warehouse: Warehouse, changes: DataFrame, batch: MicroBatch
) -> None:
    assignments = {
        name: col(name) + zero_if_null(delta_col)
        for name, delta_col in BALANCE_DELTA_COLUMNS.items()
    }
    apply_deltas = partial(
        update_from, changes=changes, key=CURRENT_BALANCES.key, assignments=assignments
    )
    warehouse.rewrite_matching(
        CURRENT_BALANCES,
        changes.select(*CURRENT_BALANCES.key),
        apply_deltas,
        progress=batch.progress,
    )


def _accumulate_daily_sums(existing: DataFrame, batch: MicroBatch) -> DataFrame:
    """Add the batch's daily sums to the existing sums for the same keys, keeping previous values in `old_*` columns.

    Uses a join because re-aggregating the union would hold each of the batch's keys in two more hash tables.
    """
    key = TURNOVER_MART.key
    batch_sums = compute_daily_sums(batch.rows, find_hot_accounts(batch.rows))
    matched_sums = (
        semi_join(existing, batch_sums.select(*key))
        .groupBy(*key)
        .agg(*map(F.sum, AMOUNT_COLUMNS))
    )
    old_sums = matched_sums.toDF(*(f"old_{name}" for name in (*key, *AMOUNT_COLUMNS)))
    joined = old_sums.join(
        batch_sums, [col(f"old_{name}").eqNullSafe(col(name)) for name in key], "right"
    )
    totals = (
        coalesce(col(name) + col(f"old_{name}"), name, f"old_{name}").alias(name)
        for name in AMOUNT_COLUMNS
    )
    return joined.select(*key, *totals, *(f"old_{name}" for name in AMOUNT_COLUMNS))


def _store(
    warehouse: Warehouse,
    table: Table,
    updates: DataFrame,
    days: Sequence[date],
    batch: MicroBatch,
) -> int:
    """Upsert `updates` into the table, replacing existing rows with the same key."""
    keys = updates.select(*table.key)

    def upsert_rows(existing: DataFrame) -> DataFrame:
        return anti_join(existing, keys).unionByName(updates)

    return warehouse.rewrite_matching(table, keys, upsert_rows, days, batch.progress)


def keep_postings_distinct(
    warehouse: Warehouse, arrivals: StreamSource
) -> StreamingQuery:
    """Deduplicate postings with no lateness limit, tracking each one's occurrence count and earliest arrival time."""
    warehouse.create(DISTINCT_POSTINGS)

    def process_batch(batch: MicroBatch) -> int:
        if not batch.is_new_to(warehouse, DISTINCT_POSTINGS):
            return 0
        days = collect_distinct_dates(batch.rows, "oper_date")
        key = DISTINCT_POSTINGS.key
        incoming = batch.rows.selectExpr(
            *key, "1L as copy_count", "received_at as first_received_at"
        )

        def merge_postings(existing: DataFrame) -> DataFrame:
            agg_exprs = F.sum("copy_count").alias("copy_count"), F.min(
                "first_received_at"
            ).alias("first_received_at")
            return existing.unionByName(incoming).groupBy(*key).agg(*agg_exprs)

        keys = incoming.select(*key).distinct()
        return warehouse.rewrite_matching(
            DISTINCT_POSTINGS, keys, merge_postings, days, batch.progress
        )

    return start_stream(
        warehouse,
        "distinct_postings",
        arrivals.read(warehouse.spark, POSTINGS),
        arrivals,
        process_batch,
    )


def monitor_arrivals(warehouse: Warehouse, arrivals: StreamSource) -> StreamingQuery:
    """Count arrivals and back-dated postings per hour.

    The state is one small row per hour, so this uses Spark's built-in streaming aggregation. It emits cumulative
    totals, which makes the upsert idempotent.
    """
    warehouse.create(HOURLY_ARRIVALS)
    delay_days = datediff(col("received_at").cast("date"), "oper_date")
    hourly_stats = (
        arrivals.read(warehouse.spark, POSTINGS)
        .filter(col("received_at").isNotNull())
        .groupBy(hour_start("received_at").alias("hour_start"))
        .agg(
            count("*").alias("posting_count"),
            count_if(delay_days > 0).alias("late_count"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )

    def process_batch(batch: MicroBatch) -> int:
        # Without this shuffle, the single merge task would also process every state store partition.
        return warehouse.upsert(
            HOURLY_ARRIVALS, batch.rows.repartition(1), is_small=True
        )

    return start_stream(warehouse, "arrivals", hourly_stats, arrivals, process_batch)
