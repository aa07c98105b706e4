"""Rank postings by anomaly score to prioritize them for audit.

Each posting is compared with its payer's other postings. Its score is the sum of the surprisals, in nats, of its
amount, payee and timing for that account. Payer profiles are leave-one-out (they exclude the posting being scored), and
are shrunk towards the bank-wide baseline when the account has few postings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    try_divide,
    when,
    xxhash64,
)

from ledgerspark.functions.money import in_roubles
from ledgerspark.operators.checks import has_null
from ledgerspark.operators.sequence import add_global_row_number
from ledgerspark.operators.skew import (
    HotKeys,
    repartition_by_key,
    find_hot_keys,
    salted_join,
)
from ledgerspark.plans.lookups import PostingLookups
from ledgerspark.schema import TOTAL
from ledgerspark.scratch import ScratchDir
from ledgerspark.tables import DISTINCT_POSTINGS

# Weight of the bank-wide prior in each payer profile, as a pseudo-count of postings.
PRIOR_POSTINGS = 5
# Degrees of freedom of the Student's t-distribution of log amounts. Heavy tails keep amounts from dominating the score.
AMOUNT_TAIL = 8
# Mutually exclusive: a posting gets only the first indicator that matches, if any.
TIMING_INDICATORS = {
    "back_dated": "date(received_at) > oper_date",
    "at_night": "hour(received_at) not between 6 and 21",
    "at_weekend": "weekday(oper_date) >= 5",
}
# Down-weight timing, since arrival times depend as much on the bank's batch schedule as on the payer.
TIMING_WEIGHT = 0.5
INDICATORS = ("one_off_payee", *TIMING_INDICATORS)
SURPRISAL_COLUMNS = ("amount_surprise", "payee_surprise", "timing_surprise")
PAYER = "debet_account_rk"
PAYEE = "credit_account_rk"


def rank_unusual_postings(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return each distinct posting with its anomaly `score`, main `reason` and rank (`place`) by descending score.

    Derived columns are recomputed where needed rather than shuffled or persisted.
    """
    hot_keys = find_hot_keys(postings, PAYER)
    lookups = PostingLookups(postings, accounts)
    score = sum(map(col, SURPRISAL_COLUMNS))
    with ScratchDir(postings.sparkSession) as scratch:
        profiled = scratch.save(
            _profile_ordinary_payers(postings.filter(~hot_keys.match()), lookups, rates)
        )
        if hot_keys:
            hot_profiled = _profile_hot_payers(
                postings.filter(hot_keys.match()), lookups, rates, hot_keys, scratch
            )
            profiled = profiled.unionByName(hot_profiled)
        scored = _with_surprisals(
            profiled.filter(isnotnull(PAYER)),
            _compute_bank_baseline(_build_payer_profiles(profiled)),
        )
        ranked = add_global_row_number(
            scored, [score.desc(), *DISTINCT_POSTINGS.key], "place"
        )
    reasons = (
        when(col(name) == greatest(*SURPRISAL_COLUMNS), name.removesuffix("_surprise"))
        for name in SURPRISAL_COLUMNS
    )
    return ranked.select(
        "place",
        *DISTINCT_POSTINGS.key,
        "received_at",
        _amount_rub().cast(TOTAL).alias("amount_rub"),
        *SURPRISAL_COLUMNS,
        score.alias("score"),
        coalesce(*reasons).alias("reason"),
    )


def _profile_ordinary_payers(
    postings: DataFrame, lookups: PostingLookups, rates: DataFrame
) -> DataFrame:
    """Deduplicate postings and add their indicators and payer profile. All steps share a single shuffle by payer."""
    deduped = _deduplicate_postings(repartition_by_key(postings, PAYER))
    with_rates = lookups.with_rate(deduped, "debet", rates, hot=HotKeys(PAYER, {}))
    is_one_off = count("*").over(Window.partitionBy(PAYER, PAYEE)) == 1
    features = _extract_features(
        with_rates.withColumn("one_off_payee", is_one_off & ~has_null([PAYER, PAYEE]))
    )
    profile = {
        name: agg.over(Window.partitionBy(PAYER))
        for name, agg in _profile_aggregates().items()
    }
    return features.withColumn("size", _size()).withColumns(profile).drop("size")


def _profile_hot_payers(
    postings: DataFrame,
    lookups: PostingLookups,
    rates: DataFrame,
    hot_keys: HotKeys,
    scratch: ScratchDir,
) -> DataFrame:
    """Like `_profile_ordinary_payers`, but with skew-safe aggregations and joins for payers too large for one task."""
    deduped = scratch.save(_deduplicate_postings(postings))
    # A one-off payee has a single posting, so its hash can be added to the join key to avoid skew.
    hashed = deduped.withColumn("hash", xxhash64(*DISTINCT_POSTINGS.key))
    payees = hashed.groupBy(PAYER, PAYEE).agg(
        F.min("hash").alias("hash"), (count("*") == 1).alias("one_off_payee")
    )
    flagged = hashed.join(
        payees.filter("one_off_payee"), [PAYER, PAYEE, "hash"], "left"
    ).fillna(False, "one_off_payee")
    features = scratch.save(
        _extract_features(lookups.with_rate(flagged, "debet", rates, hot=hot_keys))
    )
    return salted_join(
        features, scratch.save(_build_payer_profiles(features)), hot_keys, "left"
    )


def _deduplicate_postings(postings: DataFrame) -> DataFrame:
    """Keep each posting's earliest arrival, so that re-sent duplicates do not make it look less anomalous."""
    return postings.groupBy(*DISTINCT_POSTINGS.key).agg(
        F.min("received_at").alias("received_at")
    )


def _extract_features(postings: DataFrame) -> DataFrame:
    timing = coalesce(
        *(when(expr(rule), name) for name, rule in TIMING_INDICATORS.items())
    )
    indicators = (timing.eqNullSafe(name).alias(name) for name in TIMING_INDICATORS)
    return postings.select(
        *DISTINCT_POSTINGS.key,
        "received_at",
        "debet_rate",
        "one_off_payee",
        *indicators,
    )


def _amount_rub() -> Column:
    return in_roubles("debet_amount", "debet_rate")


def _size() -> Column:
    return log1p(F.abs(_amount_rub().cast("double")))


def _profile_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions for a payer profile, keyed by column name."""
    return {
        "postings": count("*"),
        "sizes": count("size"),
        "size_sum": F.sum("size"),
        "size_squares": F.sum(F.pow("size", 2)),
        **{f"{indicator}_count": count_if(indicator) for indicator in INDICATORS},
    }


def _build_payer_profiles(features: DataFrame) -> DataFrame:
    aggregates = (agg.alias(name) for name, agg in _profile_aggregates().items())
    return features.withColumn("size", _size()).groupBy(PAYER).agg(*aggregates)


def _compute_bank_baseline(profiles: DataFrame) -> Row:
    """Compute bank-wide indicator rates, and the mean, overall variance and within-account variance of log amounts."""
    return profiles.selectExpr(
        *(
            f"(sum({indicator}_count) + 1) / (sum(postings) + 2) as {indicator}"
            for indicator in INDICATORS
        ),
        "try_divide(sum(size_sum), sum(sizes)) as mean",
        "try_divide(sum(size_squares) + 1, sum(sizes)) - pow(mean, 2) as overall_variance",
        "sum(size_squares - pow(size_sum, 2) / greatest(sizes, 1)) as scatter",
        "(scatter + 1) / (sum(greatest(sizes - 1, 0)) + 1) as variance",
    ).first()


def _with_surprisals(profiled: DataFrame, baseline: Row) -> DataFrame:
    timing = TIMING_WEIGHT * sum(
        _indicator_surprisal(indicator, baseline) for indicator in TIMING_INDICATORS
    )
    surprisals = (
        _amount_surprisal(baseline),
        _indicator_surprisal("one_off_payee", baseline),
        timing,
    )
    return profiled.withColumn("size", _size()).select(
        *DISTINCT_POSTINGS.key,
        "received_at",
        "debet_rate",
        # Round for reproducibility, since floating-point sums vary slightly with row order.
        *(
            F.round(surprisal, 6).alias(name)
            for name, surprisal in zip(SURPRISAL_COLUMNS, surprisals)
        ),
    )


def _amount_surprisal(baseline: Row) -> Column:
    """Score only amounts above the payer's mean as risky. Payers with no other amounts use the bank-wide baseline."""
    log_amount = col("size")
    num_others = greatest(col("sizes") - 1, lit(0))
    payer_mean = try_divide(col("size_sum") - log_amount, num_others)
    sum_sq_dev = greatest(
        col("size_squares")
        - log_amount * log_amount
        - num_others * payer_mean * payer_mean,
        lit(0.0),
    )
    pooled_variance = (sum_sq_dev + lit(baseline.variance) * PRIOR_POSTINGS) / (
        num_others - 1 + PRIOR_POSTINGS
    )
    payer_variance = pooled_variance * (1 + try_divide(lit(1), num_others))
    excess = greatest(log_amount - coalesce(payer_mean, lit(baseline.mean)), lit(0.0))
    variance = coalesce(payer_variance, lit(baseline.overall_variance), lit(1.0))
    surprisal = (AMOUNT_TAIL + 1) / 2 * log1p(excess * excess / variance / AMOUNT_TAIL)
    return when(log_amount.isNotNull(), surprisal).otherwise(0.0)


def _indicator_surprisal(indicator: str, baseline: Row) -> Column:
    num_others_flagged = col(f"{indicator}_count") - 1
    num_others = col("postings") - 1
    likelihood = (num_others_flagged + lit(baseline[indicator]) * PRIOR_POSTINGS) / (
        num_others + PRIOR_POSTINGS
    )
    return when(col(indicator), -log(likelihood)).otherwise(0.0)
