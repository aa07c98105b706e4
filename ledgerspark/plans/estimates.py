"""Approximate posting statistics, computed from sketches whose size is bounded regardless of row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    when,
)

from ledgerspark.functions.dates import month_start
from ledgerspark.plans.lookups import PostingLookups
from ledgerspark.plans.turnover import DEBIT, posting_legs
from ledgerspark.schema import MONEY
from ledgerspark.scratch import materialize

# HyperLogLog sketches with 2^14 and 2^12 registers have standard errors of 0.8% and 1.6%.
PERIOD_SKETCH_BITS = 14
ACCOUNT_SKETCH_BITS = 12
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000
TIE_BREAK_STEPS = 2_000


def estimate_active_accounts(postings: DataFrame) -> DataFrame:
    """Estimate the number of accounts with a posting per day and per month. Monthly estimates merge daily sketches."""
    daily_sketches = (
        posting_legs(postings)
        .groupBy("oper_date")
        .agg(
            count_if(col("side") == DEBIT).alias("posting_count"),
            hll_sketch_agg("account_rk", PERIOD_SKETCH_BITS).alias("accounts"),
        )
    )
    period_starts = create_map(
        lit("day"), "oper_date", lit("month"), month_start("oper_date")
    )
    return (
        daily_sketches.select(
            "*", explode(period_starts).alias("grain", "period_start")
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("posting_count").alias("posting_count"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("active_accounts"),
        )
    )


def estimate_counterparty_counts(postings: DataFrame) -> DataFrame:
    """Estimate distinct counterparties per account, excluding self-postings. Low-cardinality sketches stay small."""
    estimate = hll_sketch_estimate(
        hll_sketch_agg("counter_account_rk", ACCOUNT_SKETCH_BITS)
    )
    legs = posting_legs(postings.filter("debet_account_rk != credit_account_rk"))
    return legs.groupBy("account_rk").agg(
        count("*").alias("leg_count"), estimate.alias("counterparties")
    )


def estimate_amount_quantiles(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimate debit amount quantiles per month and currency. Each quantile is an amount present in the data.

    Spark's sketch stores doubles. A second pass recovers the exact decimal amount for each estimate, but runs only
    if some amount loses precision when cast to double.
    """
    debits = postings.filter(col("debet_amount").isNotNull())
    amounts = (
        PostingLookups(postings, accounts)
        .with_account(debits, "debet", "currency_rk")
        .select(
            expr(
                "struct(trunc(oper_date, 'month') as month_start, debet_currency_rk as currency_rk) as key"
            ),
            col("debet_amount").alias("amount"),
            col("debet_amount").cast("double").alias("rounded"),
        )
    )
    group_stats = materialize(
        amounts.groupBy("key").agg(
            count("*").alias("posting_count"),
            percentile_approx(
                "rounded", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("estimates"),
            bool_and(col("rounded").try_cast(MONEY).eqNullSafe(col("amount"))).alias(
                "lossless"
            ),
        )
    )
    estimates = group_stats.withColumns(
        {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
    )
    if not group_stats.filter(~col("lossless")).isEmpty():
        decimal_exprs = (
            _recover_decimal_amount(col(name), quantile).alias(name)
            for name, quantile in QUANTILES.items()
        )
        estimates = (
            amounts.join(estimates, "key")
            .groupBy("key", "posting_count")
            .agg(*decimal_exprs)
        )
    return estimates.select(
        "key.*", "posting_count", *(col(name).cast(MONEY) for name in QUANTILES)
    )


def _recover_decimal_amount(estimate: Column, quantile: float) -> Column:
    """Build an aggregate that picks the amount nearest the target rank among those that cast to the double `estimate`.

    Their offsets from that double have few significant digits, so sketching the offsets loses no precision.
    """
    is_tied = col("rounded") == estimate
    base_amount = estimate.cast("decimal(24,8)")
    offset = when(is_tied, (col("amount") - base_amount).cast("double"))
    quantile_grid = expr(
        f"array({', '.join(f'{step / TIE_BREAK_STEPS}D' for step in range(TIE_BREAK_STEPS + 1))})"
    )
    relative_rank = (
        quantile * count("*") - count_if(col("rounded") < estimate)
    ) / count_if(is_tied)
    step = greatest(
        least(floor(relative_rank * TIE_BREAK_STEPS), lit(TIE_BREAK_STEPS)), lit(0)
    ).cast("int")
    return F.max(base_amount) + percentile_approx(
        offset, quantile_grid, QUANTILE_ACCURACY
    )[step].cast(MONEY)
