"""Forecast the daily number of debit postings per ledger account.

Bank-wide volume has far more stable seasonality than any single ledger account, so the forecast is top-down. The model
predicts the total from weekday and day-of-month effects such as paydays, then allocates it to ledger accounts by their
recent share. It trains on the full history, with weights that decay exponentially with age.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from itertools import accumulate
from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    datediff,
    floor,
    get,
    inline,
    least,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from ledgerspark.functions.dates import Period
from ledgerspark.operators.checks import collect_distinct_dates
from ledgerspark.plans.lookups import with_account
from ledgerspark.scratch import materialize

WEEKDAYS = range(7)
# Half-life of the exponential decay applied to each day's weight.
HALF_LIFE_DAYS = 28
# Detect outliers within windows of this many weeks, so that long-term growth is not mistaken for a spike.
SEASON_WEEKS = 12
# Shrinkage priors: a day-of-month or per-ledger-account weekday effect gets half weight at this many expected postings.
MONTH_DAY_PRIOR = 500
WEEKDAY_PRIOR = 200


def forecast_volumes(
    postings: DataFrame, accounts: DataFrame, horizon: Period
) -> DataFrame:
    """Train on the postings before `horizon`, and return the forecast and actual counts for each day in it."""
    postings = postings.filter(col("oper_date") <= horizon.last)
    days = collect_distinct_dates(postings, "oper_date")
    counts = materialize(count_daily_postings(postings, accounts, days))
    history = Period(min([*days, horizon.eve]), horizon.eve)

    training = _smooth_outlier_counts(
        counts.filter(col("on_date") <= history.last), history
    )
    volumes = dict(training.groupBy("on_date").sum("usual_count").collect())
    forecasts = (
        struct(
            lit(day).alias("on_date"),
            _forecast(volumes, history, day).alias("forecast_count"),
        )
        for day in horizon.days()
    )
    return (
        _build_weekday_profiles(training, history)
        .select("ledger_account", inline(array(*forecasts)))
        .join(
            counts.filter(horizon.holds("on_date")),
            ["ledger_account", "on_date"],
            "left",
        )
        .selectExpr(
            "ledger_account",
            "on_date",
            "coalesce(actual_count, 0) as actual_count",
            "forecast_count",
        )
    )


def count_daily_postings(
    postings: DataFrame, accounts: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Count postings by `on_date` and debited `ledger_account`, excluding unknown accounts."""
    per_account = (
        postings.groupBy("debet_account_rk", "oper_date")
        .count()
        .toDF("account_rk", "on_date", "debits")
    )
    matched = with_account(per_account, accounts, days, "ledger_account").dropna()
    return matched.groupBy("ledger_account", "on_date").agg(
        F.sum("debits").alias("actual_count")
    )


def _smooth_outlier_counts(counts: DataFrame, history: Period) -> DataFrame:
    """Add `usual_count`, replacing spikes (e.g. from a repeatedly sent file) with the season's weekday median."""
    count = col("actual_count")
    season = floor(datediff(lit(history.last), "on_date") / (7 * SEASON_WEEKS))
    weekday_counts = collect_list(count).over(
        Window.partitionBy("ledger_account", F.weekday("on_date"), season)
    )
    num_weeks = least(
        lit(SEASON_WEEKS),
        ((history.last - history.first).days + 1) // 7 - season * SEASON_WEEKS,
    )
    # Days with no postings have no row, so locate the median in descending order to account for the missing zeros.
    median_count = coalesce(
        get(sort_array(weekday_counts, asc=False), (num_weeks / 2).cast("int")), lit(0)
    )
    is_outlier = count > 2 * median_count + 4 * sqrt(median_count) + 5
    return counts.withColumn(
        "usual_count", when(is_outlier, median_count).otherwise(count)
    )


def _build_weekday_profiles(training: DataFrame, history: Period) -> DataFrame:
    """Sum each ledger account's time-decayed posting counts, in total (`overall`) and by weekday (`weekdays`)."""
    weighted = col("usual_count") * F.pow(
        0.5, datediff(lit(history.last), "on_date") / HALF_LIFE_DAYS
    )
    per_weekday = array(
        *(
            F.sum(weighted * (F.weekday("on_date") == weekday).cast("int"))
            for weekday in WEEKDAYS
        )
    )
    return training.groupBy("ledger_account").agg(
        F.sum(weighted).alias("overall"), per_weekday.alias("weekdays")
    )


def _forecast(
    volumes: Mapping[date, int], history: Period, target_date: date
) -> Column:
    weighted = {day: volumes[day] * _decay_weight(day, history) for day in volumes}
    weekday_volume = sum(
        volume
        for day, volume in weighted.items()
        if day.weekday() == target_date.weekday()
    )
    share = col("overall") / (sum(weighted.values()) or 1)
    weekday_factor = (col("weekdays")[target_date.weekday()] + WEEKDAY_PRIOR) / (
        share * weekday_volume + WEEKDAY_PRIOR
    )
    return share * weekday_factor * estimate_total_volume(volumes, history, target_date)


def estimate_total_volume(
    volumes: Mapping[date, int], history: Period, target_date: date
) -> float:
    """Forecast the bank-wide posting count as the weekday's weighted median, scaled by a day-of-month factor."""
    # Treat weeks with no postings as missing data, such as the gap left by a mistyped year.
    week_lags = {(history.last - day).days // 7 for day in volumes} or {0}
    max_age = (history.last - history.first).days
    weeks = [
        [
            history.last - timedelta(age)
            for age in range(7 * lag, min(7 * lag + 7, max_age + 1))
        ]
        for lag in week_lags
    ]
    observed = {day: volumes.get(day, 0) for week in weeks for day in week}

    def weighted_median(weekday: int) -> int:
        days = sorted(
            [day for day in observed if day.weekday() == weekday] or observed,
            key=observed.get,
        )
        cum_weights = list(accumulate(_decay_weight(day, history) for day in days))
        return observed[
            next(
                day
                for day, weight in zip(days, cum_weights)
                if weight >= cum_weights[-1] / 2
            )
        ]

    baselines = [weighted_median(weekday) for weekday in WEEKDAYS]
    actual = expected = MONTH_DAY_PRIOR
    for week in weeks:
        # Compare each day with its own week's level, so that a ramp-up is not mistaken for a day-of-month effect.
        level = median(
            [
                observed[day] / baselines[day.weekday()]
                for day in week
                if baselines[day.weekday()]
            ]
            or [1]
        )
        for day in (day for day in week if day.day == target_date.day):
            actual = actual + observed[day]
            expected = expected + level * baselines[day.weekday()]
    return baselines[target_date.weekday()] * actual / expected


def _decay_weight(day: date, history: Period) -> float:
    return 0.5 ** ((history.last - day).days / HALF_LIFE_DAYS)
