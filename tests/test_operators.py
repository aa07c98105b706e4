from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import expr

from ledgerspark.functions.dates import Period
from ledgerspark.operators import checks, dedup, merge
from ledgerspark.operators.conform import enforce_schema
from ledgerspark.schema import Field, Table
from tests.support import assert_rows_equal, create_dataframe

ITEMS = Table(
    "test",
    "items",
    (
        Field("id", "int", required=True),
        Field("code", "string", max_length=2),
        Field("n", "int"),
    ),
)


@pytest.fixture
def items(spark):
    return lambda *rows: create_dataframe(spark, ITEMS, rows)


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_whole_rows_regardless_of_partitioning(items, partitions):
    df = items(
        (1, "b", 2), (1, None, 3), (1, "a", 1), (None, "x", None), (None, "y", 5)
    ).repartition(partitions)
    assert_rows_equal(
        dedup.keep_first(df, ["id"], "n"), [(1, "a", 1), (None, "x", None)]
    )
    assert_rows_equal(dedup.keep_last(df, ["id"], "n"), [(1, None, 3), (None, "y", 5)])
    assert_rows_equal(dedup.keep_any(df, ["id"]), [(1, "b", 2), (None, "y", 5)])


@pytest.mark.parametrize("is_small", [False, True])
def test_upsert_overwrites_with_null_but_preserves_omitted_columns(items, is_small):
    updates_df = items((1, None), (3, "c")).drop("n")
    merged_df = merge.upsert(
        items((1, "a", 1), (2, "b", 2)), updates_df, ["id"], is_small
    )
    assert_rows_equal(
        merged_df, [(1, None, 1, False), (2, "b", 2, False), (3, "c", None, True)]
    )


def test_upsert_with_only_key_columns_inserts_new_keys(items):
    merged_df = merge.upsert(items((1, "a", 1)), items((1,), (2,)).select("id"), ["id"])
    assert_rows_equal(merged_df, [(1, "a", 1, False), (2, None, None, True)])


def test_small_upsert_does_not_shuffle_large_target(spark):
    merged_df = merge.upsert(spark.range(10**9), spark.range(10), ["id"])
    plan_nodes = merged_df._jdf.queryExecution().executedPlan().toString().splitlines()
    scan_parents = [
        parent
        for parent, node in zip(plan_nodes, plan_nodes[1:])
        if "Range (0, 1000000000" in node
    ]
    assert scan_parents and all(
        "BroadcastHashJoin" in parent for parent in scan_parents
    )


def test_update_changes_only_matching_rows_without_inserting(items):
    updates_df = items((1, None, 10), (9, None, 90)).selectExpr("id", "n as extra")
    result_df = merge.update_from(
        items((1, "a", 1), (2, "b", 2)), updates_df, ["id"], {"n": expr("n + extra")}
    )
    assert_rows_equal(result_df, [(1, "a", 11), (2, "b", 2)])


def test_semi_and_anti_joins_are_null_safe(items):
    df = items((1, "a", 1), (None, "b", 2), (3, "c", 3))
    keys_df = items((1,), (1,), (None,)).select("id")
    assert_rows_equal(merge.semi_join(df, keys_df), [(1, "a", 1), (None, "b", 2)])
    assert_rows_equal(merge.anti_join(df, keys_df), [(3, "c", 3)])


@pytest.mark.parametrize(
    ("source", "absent"), [([1, 1], [2]), ([1, None], []), ([], [1, 2, None])]
)
def test_filter_not_in_follows_three_valued_logic(items, source, absent):
    result_df = checks.filter_not_in(
        items((1,), (2,), (None,)), items(*zip(source)), "id"
    )
    assert_rows_equal(result_df.select("id"), zip(absent))


@pytest.mark.parametrize("ids", [[1, 1], [1, None]])
def test_primary_key_check_rejects_duplicate_and_null_keys(items, ids):
    with pytest.raises(checks.KeyViolationError):
        checks.require_primary_key(items(*zip(ids)), ["id"])


def test_enforce_schema_matches_column_names_case_insensitively(spark):
    assert_rows_equal(
        enforce_schema(spark.sql("select 'яя' as CODE, '7' as Id"), ITEMS),
        [(7, "яя", None)],
    )


@pytest.mark.parametrize(
    ("values", "message"),
    [
        ("'a' as code", "missing columns: id"),
        ("1 as id, 2 as other", "no columns named: other"),
        ("null as id", "items.id must not be null"),
        ("1 as id, 'abc' as code", "items.code is limited to 2"),
    ],
)
def test_enforce_schema_rejects_invalid_input(spark, values, message):
    with pytest.raises(Exception, match=message):
        enforce_schema(spark.sql(f"select {values}"), ITEMS).collect()


def test_reporting_periods():
    assert Period.month_before(date(2018, 1, 1)) == Period(
        date(2017, 12, 1), date(2017, 12, 31)
    )
    assert Period.month_before(date(2018, 3, 31)) == Period(
        date(2018, 2, 28), date(2018, 3, 30)
    )
    months = Period(date(2016, 1, 31), date(2016, 3, 1)).months()
    assert [len(month.days()) for month in months] == [1, 29, 1]
    with pytest.raises(ValueError, match="ends before it starts"):
        Period(date(2018, 1, 2), date(2018, 1, 1))
