"""Tests for query execution: physical plans, pushdown and pruning, and recovery from lost shuffle output."""

from __future__ import annotations

from datetime import date

import pytest

from ledgerspark.jobs import daily_marts
from ledgerspark.plans.turnover import (
    convert_sums_to_roubles,
    compute_daily_sums,
    find_hot_accounts,
)
from ledgerspark.queries.catalog import QUERIES
from ledgerspark.queries.common import MONTH
from ledgerspark.tables import ACCOUNTS, BALANCE_MART, POSTINGS, RATES
from tests.support import (
    register_tables,
    assert_matches_duckdb,
    assert_rows_equal,
    create_dataframe,
    max_partition_size,
    lost_shuffle_output,
    settings,
    write_tables,
)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "account_statement",
        "account_version_compaction",
        "average_daily_balance",
        "corrected_opening_report",
        "double_entry_control",
        "holiday_exposure_daily",
        "loan_missing_dates",
        "posting_legs_rub",
        "posting_reversals",
    ],
)
def test_plans_have_no_broadcast_cartesian_single_partition_or_python_nodes(
    spark, data_root, capsys, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_query_plan(QUERIES[name](spark, str(data_root / "sf0.001")), capsys)
    assert [
        keyword
        for keyword in ("Broadcast", "Cartesian", "SinglePartition", "Python")
        if keyword in plan
    ] == []


def test_month_filter_is_pushed_down_to_posting_scan(spark, data_root, capsys):
    plan = get_query_plan(
        QUERIES["fx_revaluation"](spark, str(data_root / "sf0.001")), capsys
    )
    assert (
        "GreaterThanOrEqual(oper_date,2018-01-01), LessThanOrEqual(oper_date,2018-01-31)"
        in plan
    )
    assert "received_at" not in plan


@pytest.mark.parametrize(
    "name", ["approx_active_accounts", "approx_counterparties", "dormant_accounts"]
)
def test_unused_amount_columns_are_pruned(spark, data_root, capsys, name):
    assert "_amount" not in get_query_plan(
        QUERIES[name](spark, str(data_root / "sf0.001")), capsys
    )


def test_single_day_mart_read_prunes_other_partitions(warehouse, awkward_dir):
    register_tables(warehouse, awkward_dir)
    daily_marts.backfill(warehouse, MONTH)
    (path,) = warehouse.read(BALANCE_MART, [date(2018, 1, 9)]).inputFiles()
    assert "on_date=2018-01-09" in path


@pytest.mark.parametrize(
    "name", ["account_statement", "corrected_closing_report", "ledger_correspondence"]
)
@pytest.mark.usefixtures("small_hot_keys", "plain_shuffles")
def test_skew_handling_is_correct_after_shuffle_output_loss(spark, awkward_dir, name):
    result_df = QUERIES[name](spark, awkward_dir)
    with lost_shuffle_output(result_df):
        assert_matches_duckdb(result_df, awkward_dir, name)


@pytest.mark.parametrize("name", ["dropped_balances", "negative_balance_spells"])
def test_running_balances_are_not_coalesced_into_few_partitions(spark, tmp_path, name):
    accounts = [
        ("2018-01-01", "2018-01-31", account, "11111", "А", 1, "643")
        for account in range(200)
    ]
    postings = [("2018-01-09", account, 999, 5, 5) for account in range(200)]
    data_dir = write_tables(tmp_path, {ACCOUNTS: accounts, POSTINGS: postings})
    result_df = QUERIES[name](spark, data_dir)
    assert max_partition_size(result_df) <= 50
    assert_matches_duckdb(result_df, data_dir, name)


@pytest.mark.parametrize(
    "payees, hot_ones", [(range(1, 41), {0}), ([None] * 40, {0, None})]
)
@pytest.mark.usefixtures("small_hot_keys")
def test_skew_handling_preserves_converted_sums_without_broadcast(
    spark, payees, hot_ones
):
    postings_df = create_dataframe(
        spark,
        POSTINGS,
        [("2018-01-09", payee, 0, None, "5.00000001") for payee in payees],
    )
    accounts_df = create_dataframe(
        spark,
        ACCOUNTS,
        [
            ("2018-01-01", "2018-01-31", key, "11111", "А", 2, "840")
            for key in range(41)
        ],
    )
    rates_df = create_dataframe(spark, RATES, [("2018-01-01", "2018-01-31", 2, "57.5")])
    hot_keys = find_hot_accounts(postings_df)
    days = [date(2018, 1, 9)]
    assert set(hot_keys.pieces) == hot_ones
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        skew_aware_df = convert_sums_to_roubles(
            compute_daily_sums(postings_df, hot_keys),
            accounts_df,
            rates_df,
            days,
            "currency_code",
        )
        assert_rows_equal(
            skew_aware_df,
            convert_sums_to_roubles(
                compute_daily_sums(postings_df),
                accounts_df,
                rates_df,
                days,
                "currency_code",
            ),
        )
