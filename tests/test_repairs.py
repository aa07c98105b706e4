from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql.functions import raise_error

from ledgerspark import tables
from ledgerspark.jobs import repairs
from ledgerspark.operators.checks import has_null
from ledgerspark.plans import loans
from ledgerspark.queries.continuity import (
    corrected_closing_report,
    corrected_opening_report,
)
from ledgerspark.sources.data_folder import read_table
from ledgerspark.sources.deliveries import LandedRecords
from ledgerspark.sources.warehouse import Warehouse
from tests.support import (
    register_tables,
    assert_matches_duckdb,
    assert_rows_equal,
    create_dataframe,
    run_with_crashes,
)


@pytest.fixture
def dirty(warehouse, awkward_dir):
    register_tables(warehouse, awkward_dir)
    return warehouse


def get_latest_run(warehouse, table):
    return warehouse.log.history(table.process_name).first()


def test_clean_clients_reports_and_removes_duplicates(dirty):
    initial_count = dirty.read(tables.CLIENTS).count()
    repairs.clean_clients(dirty)
    cleaned_df = dirty.read(tables.CLIENTS)
    duplicate_keys = dirty.read(tables.REPEATED_CLIENTS).collect()
    assert (
        cleaned_df.count()
        == initial_count - sum(key.row_count - 1 for key in duplicate_keys)
        < initial_count
    )
    repairs.clean_clients(dirty)
    assert_rows_equal(dirty.read(tables.CLIENTS), cleaned_df)
    assert get_latest_run(dirty, tables.CLIENTS).details == {"repeated_keys": "0"}


def test_null_key_deals_are_quarantined_exactly_once_across_crashes(dirty, awkward_dir):
    null_key_df = dirty.read(tables.DEALS).filter(has_null(tables.DEALS.key))
    assert run_with_crashes(lambda: repairs.clean_deals(dirty)) == 3
    assert_rows_equal(dirty.read(tables.KEYLESS_DEALS), null_key_df)
    assert_matches_duckdb(dirty.read(tables.DEALS), awkward_dir, "deal_cleanup")


def test_opening_balance_repair_leaves_only_ineligible_breaks(spark, warehouse):
    input_rows = [
        (1, "2018-01-01", 1, 2),
        (1, "2018-01-05", None, None),
        (1, "2018-01-06", 7, 8),
        (1, "2018-01-07", 9, 3),
        (1, None, 4, 4),
    ]
    warehouse.replace(
        tables.DAILY_BALANCES,
        create_dataframe(spark, tables.DAILY_BALANCES, input_rows),
    )
    for _ in range(2):
        repairs.repair_opening_balances(warehouse)
        expected_rows = [
            input_rows[0],
            (1, "2018-01-05", 2, None),
            input_rows[2],
            (1, "2018-01-07", 8, 3),
            input_rows[4],
        ]
        assert_rows_equal(warehouse.read(tables.DAILY_BALANCES), expected_rows)
        assert_rows_equal(warehouse.read(tables.CONTINUITY_BREAKS), [(1, None, 4, 3)])


@pytest.mark.parametrize("report", [corrected_opening_report, corrected_closing_report])
def test_corrected_reports_are_sorted(spark, awkward_dir, report):
    keys = [
        (row.account_rk, row.effective_date)
        for row in report(spark, awkward_dir).collect()
    ]
    assert keys and keys == sorted(keys)


def test_failed_rebuild_preserves_existing_mart_and_logs_error(dirty, awkward_dir):
    repairs.rebuild_loan_holiday_mart(dirty)
    failing_df = dirty.read(tables.LOAN_HOLIDAY_MART).withColumn(
        "deal_name", raise_error("unreadable source")
    )
    with patch.object(
        loans, "loan_holiday_info", return_value=failing_df
    ), pytest.raises(Exception, match="unreadable"):
        repairs.rebuild_loan_holiday_mart(dirty)
    assert_matches_duckdb(
        dirty.read(tables.LOAN_HOLIDAY_MART), awkward_dir, "loan_holiday_mart"
    )
    assert (
        "unreadable source"
        in get_latest_run(dirty, tables.LOAN_HOLIDAY_MART).error_message
    )


def test_rebuild_from_empty_source_empties_mart(spark, dirty):
    repairs.rebuild_balance_turnover_mart(dirty)
    assert (
        int(
            get_latest_run(dirty, tables.BALANCE_TURNOVER_MART).details[
                "repeated_account_days"
            ]
        )
        > 0
    )
    dirty.replace(
        tables.DAILY_BALANCES, create_dataframe(spark, tables.DAILY_BALANCES, [])
    )
    repairs.rebuild_balance_turnover_mart(dirty)
    assert dirty.read(tables.BALANCE_TURNOVER_MART).isEmpty()


def test_interrupted_restore_completes_on_rerun(spark, dirty, awkward_dir):
    deliveries = LandedRecords(read_table(spark, awkward_dir, tables.FEED_RECORDS))
    assert (
        run_with_crashes(
            lambda: repairs.restore_loan_holiday_mart(
                Warehouse(spark, dirty.root), deliveries
            )
        )
        > 5
    )
    assert_matches_duckdb(
        dirty.read(tables.LOAN_HOLIDAY_MART), awkward_dir, "loan_holiday_restore"
    )
    assert {"row_count", "key_violation"} <= {
        row.finding for row in dirty.read(tables.LOAN_FINDINGS).collect()
    }


def test_restore_records_mart_staleness_before_rebuilding(spark, warehouse):
    def make_mart_row(start_date, product_rk, product_name):
        return {
            "effective_from_date": start_date,
            "product_rk": product_rk,
            "product_name": product_name,
        }

    rows_by_table = {
        tables.LOAN_HOLIDAY_MART: [
            *[make_mart_row("2018-01-01", 1, "a")] * 2,
            make_mart_row("2018-02-01", 2, "b"),
            make_mart_row(None, 2, None),
        ],
        tables.DEALS: [
            {"row_seq": 1, "deal_rk": 1, "effective_from_date": "2018-01-01"}
        ],
        tables.HOLIDAYS: [{"deal_rk": 1, "effective_from_date": "2018-02-01"}],
        tables.PRODUCTS: [(1, "a", "2018-01-01")],
    }
    for table, rows in rows_by_table.items():
        warehouse.replace(table, create_dataframe(spark, table, rows))
    repairs.restore_loan_holiday_mart(
        warehouse, LandedRecords(create_dataframe(spark, tables.FEED_RECORDS, []))
    )
    expected_findings = [
        ("size", None, None, None, 4),
        ("start_date", "2018-01-01", None, None, 2),
        ("start_date", "2018-02-01", None, None, 1),
        ("start_date", None, None, None, 1),
        ("end_date", None, None, None, 4),
        ("date_not_in_deals", "2018-02-01", None, None, 1),
        ("date_not_in_holidays", "2018-01-01", None, None, 2),
        ("orphan_product", None, 2, "b", 1),
        ("orphan_product", None, 2, None, 1),
    ]
    assert_rows_equal(warehouse.read(tables.LOAN_MART_FINDINGS), expected_findings)
