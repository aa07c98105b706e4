"""Check validity interval operators against brute-force, day-by-day results."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from ledgerspark.functions.dates import ONE_DAY, Period
from ledgerspark.operators import history
from ledgerspark.operators.skew import find_hot_keys
from ledgerspark.schema import Field, Table, ValidityColumns, fields
from tests.support import assert_rows_equal, create_dataframe, max_partition_size

VERSIONS = Table(
    "test",
    "versions",
    (
        Field("id", "bigint"),
        *fields("date", "valid_from", "valid_to"),
        Field("value", "int"),
    ),
    validity=ValidityColumns("id", "valid_from", "valid_to"),
)
DAYS = Period(date(2018, 1, 1), date(2018, 3, 31)).days()


@pytest.fixture(scope="module")
def tangled():
    """Generate versions that nest, overlap, leave gaps, have a null end date or end before they start."""
    rng = Random(3)
    return [
        (
            entity,
            start,
            None if length is None else start + timedelta(length),
            rng.randint(1, 999),
        )
        for entity in range(60)
        for start in rng.sample(DAYS[:40], rng.randint(1, 14))
        for length in [rng.choice([None, -2, 0, 0, 1, 3, 8, 20, 45])]
    ]


def expand_to_daily_rows(rows):
    return [
        (entity, day, value)
        for entity, start, end, value in rows
        for day in DAYS
        if end and start <= day <= end
    ]


@pytest.mark.parametrize("period", [None, Period(DAYS[10], DAYS[30])])
def test_timeline_selects_latest_starting_version_per_day(spark, tangled, period):
    latest_values = {
        (entity, day): value
        for entity, day, value in expand_to_daily_rows(
            sorted(tangled, key=lambda row: row[1])
        )
    }
    expected = [
        (*key, value)
        for key, value in latest_values.items()
        if not period or period.first <= key[1] <= period.last
    ]
    assert_rows_equal(
        expand_to_daily_rows(
            history.build_timeline(
                create_dataframe(spark, VERSIONS, tangled), "id", period
            ).collect()
        ),
        expected,
    )


def test_timeline_resolves_century_of_overlapping_versions(spark):
    days = Period(date(1918, 1, 1), date(2018, 1, 1)).days()
    rows = [
        (1, day, day if index % 2 else date.max, index)
        for index, day in enumerate(days[::2])
    ]
    timeline_df = history.build_timeline(create_dataframe(spark, VERSIONS, rows), "id")
    assert timeline_df.count() == len(rows) + len(rows) // 2
    assert history.filter_valid_at(timeline_df, days[4003]).first().value == 2000


def test_merged_intervals_cover_same_days_and_are_not_adjacent(spark, tangled):
    versions_df = history.drop_empty_intervals(
        create_dataframe(spark, VERSIONS, tangled + tangled[:50])
    )
    intervals = history.merge_intervals(versions_df, ["id"], lit(0)).collect()
    covered_days = {
        (entity, day, 0) for entity, day, _ in expand_to_daily_rows(tangled)
    }
    assert_rows_equal(expand_to_daily_rows(intervals), covered_days)
    assert not any(
        (interval.id, interval.valid_to + ONE_DAY, 0) in covered_days
        for interval in intervals
    )


def test_daily_totals_sum_rows_valid_on_each_day(spark, tangled):
    expected_totals = Counter()
    for entity, day, value in expand_to_daily_rows(tangled):
        expected_totals[day, entity] += value
    totals_df = history.compute_daily_totals(
        history.drop_empty_intervals(create_dataframe(spark, VERSIONS, tangled)),
        ["id"],
        {"sum": col("value")},
    )
    assert_rows_equal(
        totals_df, [(*key, value) for key, value in expected_totals.items()]
    )


@pytest.mark.usefixtures("small_hot_keys", "plain_shuffles")
def test_salted_join_spreads_identical_hot_key_rows_across_partitions(spark):
    facts_df = spark.range(6000, numPartitions=30).selectExpr(
        "if(id % 2 = 0, 0, id) as id", "date '2018-01-05' as day"
    )
    versions_df = create_dataframe(
        spark,
        VERSIONS,
        [(0, DAYS[0], DAYS[4], 1), (0, DAYS[5], DAYS[9], 2), (1, DAYS[4], DAYS[4], 3)],
    )
    unsalted_df = history.join_versions(facts_df, versions_df, "id", "day")
    salted_df = history.join_versions(
        facts_df, versions_df, "id", "day", hot=find_hot_keys(facts_df, "id")
    )
    assert_rows_equal(salted_df, unsalted_df)
    assert max_partition_size(salted_df) < 1500 < 3000 < max_partition_size(unsalted_df)
