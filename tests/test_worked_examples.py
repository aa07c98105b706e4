"""Test report queries against hand-calculated results on small tables. The feed records are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from ledgerspark import tables
from ledgerspark.functions.dates import Period
from ledgerspark.queries import continuity, loans, marts, trial_balance
from tests.support import assert_rows_equal, write_tables
from tests.two_accounts import TWO_ACCOUNTS


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, table_rows, **params: query(
        spark, write_tables(tmp_path, table_rows), **params
    )


def version(start, end, **values):
    return {"effective_from_date": start, "effective_to_date": end, **values}


def test_fx_revaluation_reflects_rate_increase_from_50_to_60_roubles(run):
    assert_rows_equal(
        run(marts.fx_revaluation, TWO_ACCOUNTS), [(2, 2, 11, 540, 60, 660, 120)]
    )


def test_average_daily_balance_includes_days_without_postings_only_within_validity_period(
    run,
):
    expected = [
        (1, "2018-01-01", 31, Decimal("143.87096774"), 140, 200),
        (1, "2018-02-01", 28, 140, 140, 140),
        (2, "2018-01-01", 31, Decimal("543.87096774"), 540, 600),
        (2, "2018-02-01", 15, 540, 540, 540),
    ]
    assert_rows_equal(run(marts.average_daily_balance, TWO_ACCOUNTS), expected)


def test_rate_correction_restates_only_days_in_its_validity_period(run):
    correction = (
        1,
        "md_exchange_rate_d",
        1,
        "data_actual_date;currency_rk;reduced_cource",
        b"2018-01-02;2;65",
    )
    impact_df = run(
        marts.rate_correction_impact,
        {**TWO_ACCOUNTS, tables.FEED_RECORDS: [correction]},
    )
    assert_rows_equal(impact_df, [("2018-01-03", 2, 60, 65, 0, 5)])


def test_balance_aging_applies_outflows_in_fifo_order(run):
    aging_df = run(
        marts.balance_aging,
        TWO_ACCOUNTS,
        period=Period(date(2018, 1, 1), date(2018, 1, 8)),
    )
    assert_rows_equal(aging_df, [(1, 140, 0, 100, 0, 40), (2, 11, 0, 2, 0, 9)])


def test_form_101_reconciliation_drops_balance_of_account_expiring_mid_month(run):
    reconciliation_df = run(trial_balance.form_101_reconciliation, TWO_ACCOUNTS).filter(
        "ledger_account = '22222'"
    )
    expected = [
        ("2018-01-01", 500, 40, 0, 0, 0, 540),
        ("2018-02-01", 540, 0, 540, 0, 0, 0),
    ]
    assert_rows_equal(
        reconciliation_df.drop("chapter", "ledger_account", "characteristic"), expected
    )


def test_client_exposure_uses_latest_deal_version_and_actual_holiday_end_date(run):
    deals = [
        version(
            "2017-01-01", "2018-12-31", row_seq=1, deal_rk=1, client_rk=7, deal_sum=900
        ),
        version(
            "2018-01-01", "2018-12-31", row_seq=2, deal_rk=1, client_rk=7, deal_sum=100
        ),
        version(
            "2018-01-01", "2018-01-31", row_seq=3, deal_rk=2, client_rk=7, deal_sum=20
        ),
        version(
            "2018-01-01", "2018-01-30", row_seq=4, deal_rk=3, client_rk=7, deal_sum=3
        ),
        version("2018-01-01", "2018-12-31", row_seq=5, deal_rk=4),
    ]
    terms = version("2018-01-01", "2018-12-31", loan_holiday_start_date="2018-01-01")
    terms["loan_holiday_finish_date"] = "2018-03-01"
    holidays = [
        *[{**terms, "deal_rk": 1}] * 2,
        {**terms, "deal_rk": 2, "loan_holiday_fact_finish_date": "2018-01-30"},
    ]
    clients = [(7, "2018-01-31", "2018-01-31")] * 2
    exposure_df = run(
        loans.client_exposure,
        {tables.DEALS: deals, tables.HOLIDAYS: holidays, tables.CLIENTS: clients},
    )
    assert_rows_equal(exposure_df, [(7, True, 2, 120, 100), (None, False, 1, 0, 0)])


def test_unmatched_holidays_are_classified_by_reason(run):
    expected = [
        (1, "2018-01-31", 2, "inside_version"),
        (1, "2018-02-01", 1, "outside_versions"),
        (2, "2018-01-01", 1, "unknown_deal"),
        (1, None, 1, "null_key"),
    ]
    holidays = [
        version(start, None, deal_rk=deal)
        for deal, start, row_count, _ in expected
        for _ in range(row_count)
    ]
    table_rows = {
        tables.DEALS: [version("2018-01-01", "2018-01-31", row_seq=1, deal_rk=1)],
        tables.HOLIDAYS: [*holidays, version("2018-01-01", None, deal_rk=1)],
    }
    assert_rows_equal(run(loans.holidays_lost_by_mart, table_rows), expected)


def test_snapshot_reconciliation_reports_each_status(run):
    day = "2017-12-31"
    snapshots = [(day, account, 1, 10) for account in (1, 2, 3, 9)]
    daily_balances = [
        (1, day, 0, 10),
        (1, day, 0, 4),
        (2, day, 0, 7),
        (3, "2017-12-30", 0, 10),
        (4, day, 0, 5),
    ]
    expected = [
        (day, 1, 10, 10, 0, "match"),
        (day, 2, 10, 7, 3, "differs"),
        (day, 3, 10, None, None, "no_daily"),
        (day, 4, None, 5, None, "no_snapshot"),
    ]
    table_rows = {tables.SNAPSHOTS: snapshots, tables.DAILY_BALANCES: daily_balances}
    assert_rows_equal(run(continuity.snapshot_reconciliation, table_rows), expected)


def test_form_101_edit_diff_compares_first_and_last_accepted_files_numerically(run):
    files = {
        1: {"1": "5", "2": "6", "3": "7"},
        2: {"1": "0"},
        3: {"1": "5.00", "2": "8", "4": "9"},
        4: {"1": "five"},
    }
    lines = [
        (
            file_number,
            f"2017-08-01;2017-08-31;;{ledger_account};П;{amount}{';' * 11}".encode(),
        )
        for file_number, amounts in files.items()
        for ledger_account, amount in amounts.items()
    ]
    header = ";".join(tables.FORM_101.columns)
    records = [
        (line_id, "f101", file_number, header, raw)
        for line_id, (file_number, raw) in enumerate(lines)
    ]
    diff_df = run(trial_balance.form_101_edit_diff, {tables.FEED_RECORDS: records})
    expected = [
        ("2", "edited", 6, 8),
        ("3", "removed", 7, None),
        ("4", "added", None, 9),
    ]
    assert_rows_equal(
        diff_df.select("ledger_account", "change_kind", "old_value", "new_value"),
        expected,
    )
