from __future__ import annotations

from datetime import date

import pytest

from ledgerspark.functions.dates import Period
from ledgerspark.jobs import daily_marts, loading, reporting
from ledgerspark.plans.trial_balance import find_total_mismatches
from ledgerspark.queries import trial_balance
from ledgerspark.queries.common import MONTH
from ledgerspark.sources.csv_files import read_report_file, write_report_file
from ledgerspark.sources.deliveries import LandedRecords
from ledgerspark.sources.feeds import FORM_101_FEED
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.streaming.batches import StreamSource
from ledgerspark.streaming.postings import keep_turnover_current
from ledgerspark.tables import (
    BALANCE_MART,
    FEED_RECORDS,
    FORM_101,
    FORM_101_COPY,
    POSTINGS,
    TURNOVER_MART,
)
from tests.support import (
    register_tables,
    assert_matches_duckdb,
    assert_rows_equal,
    create_dataframe,
    run_with_crashes,
    write_parquet,
    write_tables,
)
from tests.two_accounts import TWO_ACCOUNTS

FEBRUARY_FIRST = date(2018, 2, 1)
MARCH_FIRST = date(2018, 3, 1)
JANUARY_REPORT_ROWS = [
    (
        "2018-01-01",
        "2018-01-31",
        "А",
        "11111",
        "А",
        100,
        0,
        100,
        100,
        0,
        100,
        60,
        0,
        60,
        140,
        0,
        140,
    ),
    (
        "2018-01-01",
        "2018-01-31",
        None,
        "22222",
        "П",
        0,
        500,
        500,
        0,
        60,
        60,
        0,
        100,
        100,
        0,
        540,
        540,
    ),
]
FEBRUARY_REPORT_ROWS = [
    (
        "2018-02-01",
        "2018-02-28",
        "А",
        "11111",
        "А",
        140,
        0,
        140,
        0,
        0,
        0,
        0,
        0,
        0,
        140,
        0,
        140,
    ),
    (
        "2018-02-01",
        "2018-02-28",
        None,
        "22222",
        "П",
        0,
        540,
        540,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
    ),
]


@pytest.fixture
def two_months(warehouse, tmp_path):
    register_tables(warehouse, write_tables(tmp_path / "data", TWO_ACCOUNTS))
    daily_marts.backfill(warehouse, Period(date(2018, 1, 1), date(2018, 2, 28)))


@pytest.mark.usefixtures("two_months")
def test_each_run_overwrites_only_its_reporting_month(warehouse):
    for reporting_date in (FEBRUARY_FIRST, MARCH_FIRST, FEBRUARY_FIRST):
        reporting.build_form_101(warehouse, [reporting_date])
    assert_rows_equal(
        warehouse.read(FORM_101), JANUARY_REPORT_ROWS + FEBRUARY_REPORT_ROWS
    )


@pytest.mark.usefixtures("two_months")
def test_rejects_unpopulated_and_overlapping_months(warehouse):
    with pytest.raises(ValueError, match="has not been filled for 2018-03-31"):
        reporting.build_form_101(warehouse, [date(2018, 4, 1)])
    with pytest.raises(ValueError, match="must not overlap"):
        reporting.build_form_101(warehouse, [FEBRUARY_FIRST, date(2018, 2, 15)])


def test_export_can_be_edited_and_imported(spark, warehouse, tmp_path):
    csv_path = tmp_path / "out" / "form.csv"
    for rows in (FEBRUARY_REPORT_ROWS, JANUARY_REPORT_ROWS[::-1]):
        warehouse.replace(FORM_101, create_dataframe(spark, FORM_101, rows))
        reporting.export_form_101(warehouse, str(csv_path))

    assert list(csv_path.parent.iterdir()) == [csv_path]
    header, first_line, second_line = csv_path.read_text(encoding="utf-8").splitlines()
    assert header.split(";") == FORM_101.columns
    assert first_line.startswith(
        "2018-01-01;2018-01-31;А;11111;А;100.00000000;0.00000000;100.00000000;"
    )
    assert second_line.startswith("2018-01-01;2018-01-31;;22222;П;")

    csv_path.write_text(
        "\n".join([header, first_line.replace("100.0", "99.5", 1), second_line]),
        encoding="utf-8",
    )
    loading.load_file(warehouse, FORM_101_FEED, str(csv_path))
    mismatches_df = find_total_mismatches(warehouse.read(FORM_101_COPY))
    assert_rows_equal(
        mismatches_df, [("2018-01-01", "А", "11111", "А", "balance_in", 100, 99.5)]
    )


def test_csv_round_trip_preserves_edge_case_text_and_amounts(
    spark, warehouse, tmp_path
):
    texts = [" pad ", '";"', "NULL", "a\\", "a\nb", "#"]
    report_df = create_dataframe(
        spark,
        FORM_101,
        [(None, None, " ", text, None, "-999999999999999.00000001") for text in texts],
    )
    write_report_file(report_df, str(tmp_path / "form.csv"), ["ledger_account"])
    loaded_df = read_report_file(spark, str(tmp_path / "form.csv"), FORM_101)
    assert_rows_equal(loaded_df.drop("line_no"), report_df)
    assert_rows_equal(
        loaded_df.select("line_no", "ledger_account"), enumerate(sorted(texts), 1)
    )
    loading.load_file(warehouse, FORM_101_FEED, str(tmp_path / "form.csv"))
    assert_rows_equal(warehouse.read(FORM_101_COPY), report_df.replace("NULL", None))


def test_month_end_close_recovers_from_crash_at_any_stage(spark, warehouse, tmp_path):
    records = [
        (1, "ft_balance_f", 1, "on_date;account_rk;balance_out", b"31.12.2017;2;20")
    ]
    data_dir = write_tables(tmp_path / "data", {**TWO_ACCOUNTS, FEED_RECORDS: records})
    register_tables(warehouse, data_dir)
    deliveries = LandedRecords(create_dataframe(spark, FEED_RECORDS, records))
    csv_path = str(tmp_path / "form.csv")

    def run_month_end_close():
        reopened_warehouse = Warehouse(spark, warehouse.root)
        reporting.close_month(reopened_warehouse, deliveries, FEBRUARY_FIRST, csv_path)

    assert run_with_crashes(run_month_end_close) > 10
    assert_matches_duckdb(warehouse.read(FORM_101), data_dir, "month_end_close")
    assert_rows_equal(
        read_report_file(spark, csv_path, FORM_101).drop("line_no"),
        warehouse.read(FORM_101),
    )


def test_monthly_closes_match_quarterly_report_without_rewriting_january(
    spark, warehouse, awkward_dir, tmp_path
):
    register_tables(warehouse, awkward_dir)
    empty_deliveries = LandedRecords(create_dataframe(spark, FEED_RECORDS, []))
    january_file_sets = set()
    for reporting_date in (FEBRUARY_FIRST, MARCH_FIRST, date(2018, 4, 1)):
        reporting.close_month(
            warehouse, empty_deliveries, reporting_date, str(tmp_path / "form.csv")
        )
        january_file_sets.add(
            frozenset(warehouse.read(BALANCE_MART, MONTH.days()).inputFiles())
        )
    assert_matches_duckdb(warehouse.read(FORM_101), awkward_dir, "form_101_quarter")
    assert len(january_file_sets) == 1


def test_month_without_snapshot_carries_forward_previous_closing_balance(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, TWO_ACCOUNTS)
    assert_rows_equal(
        trial_balance.form_101(spark, data_dir, MARCH_FIRST), FEBRUARY_REPORT_ROWS
    )
    sheet_df = trial_balance.account_period_sheet(spark, data_dir, MARCH_FIRST)
    assert_rows_equal(sheet_df.select("account_rk", "balance_in"), [(1, 140), (2, 540)])


def test_missing_turnover_partitions_are_not_treated_as_zero(warehouse, tmp_path):
    register_tables(warehouse, write_tables(tmp_path / "data", TWO_ACCOUNTS))
    warehouse.create(TURNOVER_MART)
    for day in (MONTH.eve, MONTH.last):
        daily_marts.seed_balances(warehouse, day)
    for posting, missing_dates_pattern in zip(
        TWO_ACCOUNTS[POSTINGS], ("2018-01-01, 2018-01-02", "2018-01-03$")
    ):
        with pytest.raises(
            ValueError,
            match=f"turnover_f has not been filled for {missing_dates_pattern}",
        ):
            daily_marts.build_balance_mart(warehouse, MONTH)
        with pytest.raises(
            ValueError,
            match=f"turnover_f has not been filled for {missing_dates_pattern}",
        ):
            reporting.build_form_101(warehouse, [FEBRUARY_FIRST])
        write_parquet(tmp_path / "inbox" / f"{posting[0]}.parquet", POSTINGS, [posting])
        keep_turnover_current(
            warehouse, StreamSource(str(tmp_path / "inbox"))
        ).awaitTermination()
    daily_marts.build_balance_mart(warehouse, MONTH)
    reporting.build_form_101(warehouse, [FEBRUARY_FIRST])
    assert_rows_equal(warehouse.read(FORM_101), JANUARY_REPORT_ROWS)


def test_reconciliation_accounts_for_every_discrepancy(spark, awkward_dir):
    rows = trial_balance.form_101_reconciliation(spark, awkward_dir).collect()
    for (
        *_,
        opening,
        net_turnover,
        dropped_rub,
        lost_turnover,
        flipped_turnover,
        closing,
    ) in rows:
        assert (
            closing
            == opening
            + net_turnover
            - dropped_rub
            - lost_turnover
            - 2 * flipped_turnover
        )
    assert all(
        any(row[column] for row in rows)
        for column in ("dropped_rub", "lost_turnover", "flipped_turnover")
    )
