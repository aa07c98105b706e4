"""Models beat simple baselines on held-out rows, and never learn from those rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta
from random import Random
from statistics import mean
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerspark.jobs.scoring import score_holiday_propensity
from ledgerspark.models import forecast, propensity, segments, unusual
from ledgerspark.operators.skew import MIN_ROWS_SETTING, find_hot_keys
from ledgerspark.queries import models
from ledgerspark.queries.sql import read_sql
from ledgerspark.sources.data_folder import read_tables
from ledgerspark.tables import (
    ACCOUNTS,
    DEALS,
    HOLIDAYS,
    HOLIDAY_SCORES,
    POSTINGS,
    RATES,
)
from tests.support import (
    register_tables,
    assert_rows_equal,
    create_dataframe,
    run_sql,
    saved_plans,
    settings,
    write_tables,
)

CUTOFF = date(2017, 10, 1)


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def test_holiday_scores_beat_the_share_per_deal_type(warehouse, large_dir):
    statement = f"""
        select distinct on (deal_rk)
            deal_rk, deal_type_cd, effective_from_date < '{CUTOFF}',
            exists (from rd_loan_holiday holidays where holidays.deal_rk = deals.deal_rk)
        from ({read_sql("deal_cleanup")}) deals
        order by effective_from_date
    """
    deals = run_sql(large_dir, statement)[1]
    outcomes = defaultdict(list)
    for _, deal_type, is_older, had_holiday in deals:
        for group in {deal_type, None} if is_older else ():
            outcomes[group].append(had_holiday)
    shares = {group: mean(values) for group, values in outcomes.items()}
    baseline = mean(
        (shares.get(kind, shares[None]) - had) ** 2
        for _, kind, is_older, had in deals
        if not is_older
    )

    register_tables(warehouse, large_dir)
    score_holiday_propensity(warehouse, CUTOFF)
    scores = warehouse.read(HOLIDAY_SCORES).collect()
    error = mean((row.score - row.had_holiday) ** 2 for row in scores)

    assert_rows_equal(
        [row[:2] for row in scores],
        [(deal, had) for deal, _, is_older, had in deals if not is_older],
    )
    assert error < 0.99 * baseline
    logged = warehouse.log.history(HOLIDAY_SCORES.process_name).first().details
    assert float(logged["mean_squared_error"]) == pytest.approx(error)


def test_holidays_of_scored_deals_do_not_reach_the_saved_model(warehouse, awkward_dir):
    register_tables(warehouse, awkward_dir)
    cutoff = date(2018, 1, 1)
    score_holiday_propensity(warehouse, cutoff)
    scores = dict(warehouse.read(HOLIDAY_SCORES).drop("had_holiday").collect())
    assert scores and all(0 < score < 1 for score in scores.values())

    warehouse.replace(
        HOLIDAYS, warehouse.read(HOLIDAYS).filter(~col("deal_rk").isin(list(scores)))
    )
    model = PipelineModel.load(score_holiday_propensity(warehouse, cutoff))
    newer = propensity.build_deal_features(
        warehouse.read(DEALS), warehouse.read(HOLIDAYS)
    )
    rescored = propensity.score(
        model, newer.filter(col("effective_from_date") >= cutoff)
    )
    assert dict(rescored.drop("had_holiday").collect()) == pytest.approx(
        scores, abs=1e-9
    )


def test_without_older_deals_every_score_is_one_half(spark, awkward_dir):
    assert {
        row.score for row in models.holiday_propensity(spark, awkward_dir).collect()
    } == {0.5}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_the_forecast_beats_repeating_the_last_week(spark, data_root, scale):
    statement = f"select debet_ledger, oper_date, count(*) from ({read_sql('rated_postings')}) group by all"
    counts = Counter(
        {
            row[:2]: row[2]
            for row in run_sql(data_root / scale, statement)[1]
            if row[0] is not None
        }
    )
    horizon = models.LAST_FORTNIGHT
    ledgers = {ledger for ledger, day in counts if day < horizon.first}
    last_week = {
        day.weekday(): day
        for day in (horizon.first - timedelta(back) for back in range(1, 8))
    }

    rows = models.posting_volume_forecast(spark, str(data_root / scale)).collect()

    actual = [
        (ledger, day, counts[ledger, day])
        for ledger in ledgers
        for day in horizon.days()
    ]
    assert_rows_equal([row[:3] for row in rows], actual)
    baseline = sum(
        abs(count - counts[ledger, last_week[day.weekday()]])
        for ledger, day, count in actual
    )
    assert (
        sum(abs(row.forecast_count - row.actual_count) for row in rows) < 0.9 * baseline
    )


def test_a_flood_of_copies_does_not_move_the_forecast(spark, data_root):
    postings, accounts = read_tables(
        spark, str(data_root / "sf0.01"), POSTINGS, ACCOUNTS
    )
    flood = create_dataframe(
        spark,
        POSTINGS,
        [postings.filter("oper_date = date '2018-02-20'").first()] * 15_000,
    )
    calm, flooded = (
        forecast.forecast_volumes(known, accounts, models.LAST_FORTNIGHT)
        .select(F.sum("forecast_count"))
        .first()[0]
        for known in (postings, postings.unionByName(flood))
    )
    assert flooded == pytest.approx(calm, rel=0.01)


def test_a_posting_of_half_a_year_ago_still_moves_the_forecast(spark):
    accounts = create_dataframe(
        spark,
        ACCOUNTS,
        [("2017-01-01", "2018-12-31", rk, f"{rk}" * 5, "А", 1, "643") for rk in (1, 2)],
    )
    recent = [(date(2018, 3, day), 9, 1) for day in range(1, 18)]
    postings = create_dataframe(spark, POSTINGS, [*recent, ("2017-09-20", 9, 2)])
    forecasts = forecast.forecast_volumes(postings, accounts, models.LAST_FORTNIGHT)
    totals = dict(forecasts.groupBy("ledger_account").sum("forecast_count").collect())
    assert 0 < totals["22222"] < 0.1 and 13.9 < totals["11111"] < 14


def test_the_forecast_does_not_look_ahead(spark, awkward_dir):
    postings, accounts = read_tables(spark, awkward_dir, POSTINGS, ACCOUNTS)
    horizon = models.LAST_FORTNIGHT
    informed, blind = (
        {
            row[:2]: row.forecast_count
            for row in forecast.forecast_volumes(known, accounts, horizon).collect()
        }
        for known in (postings, postings.filter(col("oper_date") < horizon.first))
    )
    assert informed == pytest.approx(blind)
    assert all(0 <= count < 100 for count in informed.values())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_settled_and_tighter_than_bands_of_debits(spark, data_root, scale):
    statement = f"""
        select account_rk, count(*) filter (side = 'D'), count(*) filter (side = 'C'), count(distinct oper_date)
        from ({read_sql("posting_legs")})
        group by all
    """
    rows = (
        models.account_segments(spark, str(data_root / scale))
        .orderBy("debet_count", "account_rk")
        .collect()
    )
    assert_rows_equal(
        [row[:4] for row in rows], run_sql(data_root / scale, statement)[1]
    )
    assert_good_segments(rows)


def test_segments_are_no_looser_than_bands_that_are_already_ideal(spark):
    credits = np.exp(np.linspace(1, 6, 900)).astype(int).tolist()
    postings = [
        ("2018-01-01", payee, payee)
        for payee, count in enumerate(credits)
        for _ in range(count)
    ]
    accounts = segments.segment_accounts(create_dataframe(spark, POSTINGS, postings), 6)
    assert_good_segments(accounts.orderBy("debet_count", "account_rk").collect())


def assert_good_segments(rows):
    points = np.log1p([row[1:4] for row in rows])
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(6))
    means = np.array([points[labels == segment].mean(axis=0) for segment in range(6)])
    assert (
        ((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    bands = sum(
        ((band - band.mean(axis=0)) ** 2).sum() for band in np.array_split(points, 6)
    )
    assert ((points - means[labels]) ** 2).sum() <= bands


@pytest.mark.parametrize(("payees", "in_use"), [(2, 3), (40, 6)])
def test_segments_are_all_used_even_if_debits_tell_no_accounts_apart(
    spark, payees, in_use
):
    postings = [
        ("2018-01-01", payee, 0) for payee in range(1, payees + 1) for _ in range(payee)
    ]
    assert (
        segments.segment_accounts(create_dataframe(spark, POSTINGS, postings), 6)
        .select("segment")
        .distinct()
        .count()
        == in_use
    )


@patch.multiple(segments, SETTLED_SHARE=0, MAX_ITERATIONS=2)
def test_unsettled_segments_are_not_returned(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        segments.segment_accounts(
            create_dataframe(spark, POSTINGS, [("2018-01-01", 1, 2)]), 2
        )


def test_every_distinct_posting_is_ranked_by_several_tasks(spark, data_root):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        ranked = models.unusual_postings(spark, str(data_root / "sf0.001"))
    places, scores = zip(*sorted(ranked.select("place", "score").collect()))
    assert list(places) == list(
        range(
            1,
            len(run_sql(data_root / "sf0.001", read_sql("stream_posting_dedup"))[1])
            + 1,
        )
    )
    assert list(scores) == sorted(scores, reverse=True) and len(ranked.inputFiles()) > 4


def test_planted_oddities_lead_the_unusual_postings(spark, tmp_path):
    random = Random(11)
    weekdays = [
        day
        for day in (date(2018, 1, 1) + timedelta(offset) for offset in range(84))
        if day.weekday() < 5
    ]

    def posting(payer, day, payee=None, times=1, hour=12):
        amount = int(10 ** (2 + payer % 4) * times * random.uniform(0.7, 1.4))
        regular_payee = 100 + payer + random.randint(0, 1)
        return (
            day,
            payee or regular_payee,
            payer,
            amount,
            amount,
            datetime.combine(day, time(hour)),
        )

    habitual = [
        posting(payer, day, hour=3 if payer == 9 else 12)
        for payer in range(20)
        for day in weekdays
    ]
    planted = [
        posting(0, weekdays[5], times=100),
        posting(1, weekdays[6], payee=777),
        posting(2, weekdays[7], hour=3),
    ]
    odd_rows = [
        (weekdays[0], 104, 4, None, None, None),
        (weekdays[1], 104, 4, 0, 0, None),
        planted[1],
    ]
    data_dir = write_tables(tmp_path, {POSTINGS: habitual + planted + odd_rows})
    ranked = models.unusual_postings(spark, data_dir, places=10)

    leaders = ranked.filter("place <= 3").select("debet_account_rk", "reason")
    assert_rows_equal(leaders, [(0, "amount"), (1, "payee"), (2, "timing")])
    assert ranked.count() == 10


def test_accounts_without_amounts_or_history_still_get_a_score(spark, tmp_path):
    postings = [
        ("2018-01-01", 2, 1, None, None),
        ("2018-01-06", 1, 2, -5, -5),
        ("2018-01-06", 3, 3, 5, 5),
    ]
    ranked = models.unusual_postings(
        spark, write_tables(tmp_path, {POSTINGS: postings})
    )
    scores = [row.score for row in ranked.collect()]
    assert len(scores) == 3 and np.isfinite(scores).all()


@pytest.mark.parametrize(
    "query",
    [
        models.holiday_propensity,
        models.posting_volume_forecast,
        models.account_segments,
        models.unusual_postings,
    ],
)
def test_models_of_an_empty_bank_are_empty(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_postings_are_shuffled_once_to_be_scored_and_once_to_be_ranked(spark):
    postings = create_dataframe(
        spark, POSTINGS, [("2018-01-09", payee, payee % 3, 5, 5) for payee in range(12)]
    )
    accounts = create_dataframe(
        spark, ACCOUNTS, [("2018-01-01", "2018-12-31", 1, "11111", "А", 7, "840")]
    )
    rates = create_dataframe(spark, RATES, [("2018-01-01", "2018-12-31", 7, 60)]).hint(
        "broadcast"
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), saved_plans() as plans:
        ranked = unusual.rank_unusual_postings(postings, accounts, rates)
    steps = "".join(plans).split("\n\n")
    assert (
        sum(") Exchange\n" in step and "credit_amount" in step for step in steps) == 2
    )
    assert_rows_equal(
        ranked.select("debet_account_rk", "amount_rub"), [(0, 5), (1, 300), (2, 5)] * 4
    )


@pytest.mark.parametrize("busiest", [1, None])
def test_hot_payers_are_scored_like_any_other(spark, busiest):
    random = Random(5)
    payers = [busiest] * 60 + [1, 2, 3, None] * 8
    payees = [None, None, *range(40)]
    days = [date(2018, 1, day) for day in range(1, 10)]
    rows = [
        (random.choice(days), random.choice(payees), payer, 1, random.randint(1, 999))
        for payer in payers
    ]
    postings = create_dataframe(spark, POSTINGS, rows + rows[::9])
    accounts = create_dataframe(
        spark, ACCOUNTS, [("2018-01-03", "2018-12-31", 1, "11111", "А", 7, "840")]
    )
    rates = create_dataframe(spark, RATES, [("2018-01-01", "2018-12-31", 7, 60)])
    with settings(spark, {MIN_ROWS_SETTING: 20}):
        assert set(find_hot_keys(postings, "debet_account_rk").pieces) == {busiest}
        split = unusual.rank_unusual_postings(postings, accounts, rates)
    assert_rows_equal(split, unusual.rank_unusual_postings(postings, accounts, rates))
