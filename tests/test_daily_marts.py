from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

import pytest

from ledgerspark.functions.dates import Period
from ledgerspark.jobs import daily_marts
from ledgerspark.plans import lookups
from ledgerspark.queries.common import MONTH, QUARTER
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.tables import (
    ACCOUNTS,
    BALANCE_MART,
    POSTINGS,
    RATES,
    SNAPSHOTS,
    TURNOVER_MART,
)
from tests.support import (
    register_tables,
    assert_matches_duckdb,
    assert_rows_equal,
    create_dataframe,
    run_with_crashes,
    write_tables,
)
from tests.two_accounts import TWO_ACCOUNTS

FIRST_DAYS = Period(date(2018, 1, 1), date(2018, 1, 3))


@pytest.fixture
def fill(warehouse, tmp_path):
    def build_marts(rows_by_table, period):
        register_tables(warehouse, write_tables(tmp_path / "data", rows_by_table))
        daily_marts.seed_balances(warehouse, period.eve)
        daily_marts.build_daily_marts(warehouse, period)

    return build_marts


def test_rouble_balances_are_never_revalued(warehouse, fill):
    fill(TWO_ACCOUNTS, FIRST_DAYS)
    daily_marts.seed_balances(warehouse, FIRST_DAYS.eve)
    expected = [
        ("2017-12-31", 1, 100, 100),
        ("2018-01-01", 1, 200, 200),
        ("2018-01-02", 1, 200, 200),
        ("2018-01-03", 1, 140, 140),
        ("2017-12-31", 2, 10, 500),
        ("2018-01-01", 2, 12, 600),
        ("2018-01-02", 2, 12, 600),
        ("2018-01-03", 2, 11, 540),
    ]
    assert_rows_equal(warehouse.read(BALANCE_MART), expected)


def test_both_marts_share_one_account_timeline(fill):
    with patch.object(
        lookups, "account_versions", wraps=lookups.account_versions
    ) as account_versions_spy:
        fill(TWO_ACCOUNTS, FIRST_DAYS)
    assert account_versions_spy.call_count == 1


def test_missing_accounts_table_is_logged_as_turnover_mart_error(warehouse):
    warehouse.create(POSTINGS)
    with pytest.raises(FileNotFoundError, match=ACCOUNTS.name):
        daily_marts.build_daily_marts(warehouse, FIRST_DAYS)
    assert_rows_equal(
        warehouse.log.runs().select("process_name", "status"),
        [(TURNOVER_MART.process_name, "ERROR")],
    )


def test_balance_resets_after_gap_or_unknown_account_type(warehouse, fill):
    days = MONTH.days()[:7]
    account_types = {0: "А", 1: "П", 3: "А", 4: "A", 5: "А", 6: "А"}
    rows_by_table = {
        ACCOUNTS: [
            (days[index], days[index], 1, "11111", account_type, 1, "643")
            for index, account_type in account_types.items()
        ],
        SNAPSHOTS: [(MONTH.eve, 1, 1, 100)],
        POSTINGS: [(day, 9, 1, 1, 1) for day in days],
    }
    fill(rows_by_table, Period.spanning(days))
    balances = {
        row.on_date.day: row.balance_out
        for row in warehouse.read(BALANCE_MART, days).collect()
    }
    assert balances == {1: 101, 2: 100, 4: 1, 5: None, 6: 1, 7: 2}


def test_sums_are_converted_once_and_rounded_half_away_from_zero(warehouse, fill):
    unit = Decimal("0.00000001")
    rows_by_table = {
        **TWO_ACCOUNTS,
        RATES: [("2018-01-01", "2018-01-01", 2, "0.5")],
        POSTINGS: [("2018-01-01", 2, 2, -unit, unit)] * 5
        + [("2018-01-01", 7, 8, None, None)],
    }
    fill(rows_by_table, FIRST_DAYS)
    expected = [
        (2, -5 * unit, -3 * unit, 5 * unit, 3 * unit),
        (7, None, None, 0, 0),
        (8, 0, 0, None, None),
    ]
    assert_rows_equal(warehouse.read(TURNOVER_MART).drop("on_date"), expected)


def test_rerun_clears_partition_whose_postings_were_deleted(spark, warehouse, fill):
    fill(TWO_ACCOUNTS, FIRST_DAYS)
    warehouse.replace(POSTINGS, create_dataframe(spark, POSTINGS, []))
    daily_marts.build_turnover_mart(warehouse, [FIRST_DAYS.last])
    assert {row.on_date for row in warehouse.read(TURNOVER_MART).collect()} == {
        FIRST_DAYS.first
    }


def test_backfill_matches_incremental_daily_runs(warehouse, awkward_dir):
    period = Period(date(2018, 1, 1), date(2018, 1, 12))
    register_tables(warehouse, awkward_dir)
    daily_marts.backfill(warehouse, period)
    backfilled_df = warehouse.read(BALANCE_MART)
    for day in period.days():
        daily_marts.build_balance_mart_for_day(warehouse, day)
    assert_rows_equal(warehouse.read(BALANCE_MART), backfilled_df)


def test_backfill_resumes_after_crashes_without_rewriting_partitions(
    spark, warehouse, awkward_dir
):
    register_tables(warehouse, awkward_dir)
    seen_files = set()

    def get_active_files():
        marts = filter(warehouse.exists, (TURNOVER_MART, BALANCE_MART))
        return {path for mart in marts for path in warehouse.read(mart).inputFiles()}

    def resume_backfill():
        seen_files.update(get_active_files())
        daily_marts.backfill(
            Warehouse(spark, warehouse.root), QUARTER, days_per_step=30
        )

    assert run_with_crashes(resume_backfill) > 3
    assert_matches_duckdb(
        warehouse.read(BALANCE_MART, QUARTER.days()), awkward_dir, "quarter_balances"
    )
    assert_matches_duckdb(
        daily_marts.compute_control_totals(warehouse, QUARTER),
        awkward_dir,
        "daily_marts_restart",
    )
    assert seen_files <= get_active_files()


def test_late_posting_does_not_rewrite_earlier_partitions(spark, warehouse, fill):
    cutoff = datetime(2018, 1, 4)
    fill(TWO_ACCOUNTS, FIRST_DAYS)
    assert daily_marts.apply_late_postings(warehouse, FIRST_DAYS, cutoff).isEmpty()
    first_day_files = warehouse.read(BALANCE_MART, [FIRST_DAYS.first]).inputFiles()

    warehouse.append(
        POSTINGS,
        create_dataframe(spark, POSTINGS, [("2018-01-02", 9, 1, 5, 5, cutoff)]),
    )
    changes_df = daily_marts.apply_late_postings(warehouse, FIRST_DAYS, cutoff)

    assert_rows_equal(
        changes_df,
        [("2018-01-02", 1, 200, 205, 200, 205), ("2018-01-03", 1, 140, 145, 140, 145)],
    )
    assert (
        warehouse.read(BALANCE_MART, [FIRST_DAYS.first]).inputFiles() == first_day_files
    )


def test_missing_snapshot_does_not_delete_stored_balances(warehouse, fill):
    fill(TWO_ACCOUNTS, FIRST_DAYS)
    with pytest.raises(ValueError, match="no snapshot of 2018-01-03"):
        daily_marts.seed_balances(warehouse, FIRST_DAYS.last)
    assert warehouse.read(BALANCE_MART, [FIRST_DAYS.last]).count() == 2


@pytest.mark.parametrize(
    ("snapshot_days", "opening"),
    [
        (["2017-12-31"], 140),
        (["2017-12-31", "2018-01-02"], 40),
        (["2018-01-04"], 100),
        (["2017-11-30"], 40),
    ],
)
def test_opening_balances_use_latest_snapshot_since_year_end(
    warehouse, tmp_path, snapshot_days, opening
):
    snapshots = [(day, 1, 1, 100) for day in snapshot_days]
    register_tables(
        warehouse,
        write_tables(tmp_path / "data", {**TWO_ACCOUNTS, SNAPSHOTS: snapshots}),
    )
    period = Period.of_day(date(2018, 1, 5))
    daily_marts.ensure_opening_balances(warehouse, period)
    assert (
        warehouse.read(BALANCE_MART, [period.eve])
        .filter("account_rk = 1")
        .first()
        .balance_out
        == opening
    )
