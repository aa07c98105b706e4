"""Tests that skew-aware windows match native Spark windows without creating oversized partitions."""

from __future__ import annotations

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lag, lead, lit, row_number

from ledgerspark.operators.sequence import SkewAwareWindow, ascending, sort_rows
from ledgerspark.operators.skew import find_hot_keys
from ledgerspark.schema import MONEY, Field, Table, fields
from tests.support import assert_rows_equal, create_dataframe, max_partition_size

pytestmark = pytest.mark.usefixtures("small_hot_keys", "plain_shuffles")

ENTRIES = Table(
    "test", "entries", (*fields("bigint", "key", "step"), Field("amount", MONEY))
)
ORDER_COLUMNS = ["step", "amount"]
NUM_ROWS = 3000


@pytest.fixture(params=["one key", "null key", "two keys", "identical rows"])
def rows(request, spark):
    rng = Random(5)

    def make_entry(key):
        return (
            key,
            rng.choice([None, *range(30)]),
            rng.choice([None, Decimal("0.00000001"), 7, -(10**14)]),
        )

    make_hot_key_entry = {
        "one key": lambda: make_entry(1),
        "null key": lambda: make_entry(None),
        "two keys": lambda: make_entry(rng.choice([1, None])),
        "identical rows": lambda: (1, 4, 7),
    }[request.param]
    entries = [
        make_hot_key_entry() if index % 2 else make_entry(rng.randint(1, 200))
        for index in range(NUM_ROWS)
    ]
    return create_dataframe(spark, ENTRIES, entries).repartition(16)


@pytest.fixture
def plain(spark):
    return Window.partitionBy("key").orderBy(*ascending(ORDER_COLUMNS))


def test_lag_and_lead_match_native_window(rows, plain):
    window = SkewAwareWindow(rows, "key", ORDER_COLUMNS)
    assert window.hot
    assert_rows_equal(
        window.with_previous("amount", "other"),
        rows.select("*", lag("amount").over(plain)),
    )
    assert_rows_equal(
        window.with_next("amount", "other"),
        rows.select("*", lead("amount").over(plain)),
    )


def test_running_totals_match_native_window(rows, plain):
    amount = coalesce("amount", lit(0))
    totals_df = SkewAwareWindow(rows, "key", ORDER_COLUMNS).with_running_totals(
        {"line": lit(1), "total": amount}
    )
    cumulative_window = plain.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    assert_rows_equal(
        totals_df,
        rows.select(
            "*", row_number().over(plain), F.sum(amount).over(cumulative_window)
        ),
    )
    assert max_partition_size(totals_df) < NUM_ROWS / 4


def test_sort_puts_nulls_last_and_splits_ties_across_partitions(rows):
    sorted_df = sort_rows(rows, "key", "step")
    sort_keys = [
        [(value is None, value or 0) for value in row] for row in sorted_df.collect()
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == NUM_ROWS
    assert max_partition_size(sorted_df) < NUM_ROWS / 4


def test_uniform_distribution_has_no_hot_keys(spark):
    assert not find_hot_keys(spark.range(NUM_ROWS).selectExpr("id % 100 as key"), "key")
    assert not find_hot_keys(spark.range(0), "id")
