"""Tests for loading CSV files from disk. All contents, including the invalid records, are synthetic."""

from __future__ import annotations

from dataclasses import replace
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from ledgerspark.jobs import loading
from ledgerspark.operators.checks import KeyViolationError
from ledgerspark.queries.loading import load_products, run_history
from ledgerspark.sources import csv_records, feeds
from ledgerspark.sources.deliveries import open_deliveries, read_delivered_file
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.tables import (
    DEALS,
    FEED_RECORDS,
    FORM_101,
    FORM_101_COPY,
    POSTINGS,
    PRODUCTS,
    QUARANTINE,
    SNAPSHOTS,
)
from tests.support import assert_rows_equal, create_dataframe, settings, write_tables

SNAPSHOT_HEADER = "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\n"
POSTING_HEADER = "oper_date;credit_account_rk;debet_account_rk;credit_amount\n"
PRODUCT_HEADER = "product_rk,effective_from_date,product_name\n"
TWO_FEEDS = (feeds.SNAPSHOT_FEED, feeds.POSTING_FEED)


@pytest.fixture
def deliver(tmp_path):
    def write_feed_file(delivery_no, feed, text):
        path = tmp_path / "deliveries" / str(delivery_no) / f"{feed.name}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode(feed.encoding))
        return str(path)

    return write_feed_file


@pytest.fixture
def delivered(spark, tmp_path):
    return lambda: open_deliveries(spark, str(tmp_path / "deliveries"))


@patch.object(loading, "DELIVERIES_PER_PASS", 3)
def test_delivery_stops_at_first_error_without_blocking_later_deliveries(
    warehouse, deliver, delivered
):
    deliver(
        1,
        feeds.SNAPSHOT_FEED,
        "\ufeff" + SNAPSHOT_HEADER + "31.12.2017;1;5;10\r\n\r\n31.12.2017;01;5;11",
    )
    deliver(
        1,
        feeds.POSTING_FEED,
        POSTING_HEADER + "1-1-2018;1;2;5.5\n01-01-2018;1;2;5.50\n",
    )
    deliver(
        2,
        feeds.SNAPSHOT_FEED,
        SNAPSHOT_HEADER + "31.12.2017;2;5;20\n32.12.2017;3;5;30\n",
    )
    deliver(2, feeds.POSTING_FEED, POSTING_HEADER + "2-1-2018;1;2;9\n")
    deliver(
        3, feeds.SNAPSHOT_FEED, "balance_out;on_date;account_rk\nNaN;31.12.2017;1\n"
    )
    deliver(10, feeds.SNAPSHOT_FEED, SNAPSHOT_HEADER)
    deliver(10, feeds.POSTING_FEED, POSTING_HEADER)

    assert loading.load_deliveries(warehouse, delivered(), TWO_FEEDS) == [2, 3]

    expected_steps = [
        (1, "ft_balance_f", "SUCCESS", 1, 1),
        (1, "ft_posting_f", "SUCCESS", 1, 1),
        (2, "ft_balance_f", "ERROR", 0, 1),
        (2, "ft_posting_f", "SKIPPED", 0, 1),
        (3, "ft_balance_f", "SUCCESS", 1, 1),
        (3, "ft_posting_f", "ERROR", 0, 1),
        (10, "ft_balance_f", "SUCCESS", 0, 1),
        (10, "ft_posting_f", "SUCCESS", 0, 1),
    ]
    assert_rows_equal(loading.get_completed_steps(warehouse, TWO_FEEDS), expected_steps)
    assert_rows_equal(warehouse.read(SNAPSHOTS), [("2017-12-31", 1, 5, None)])
    assert_rows_equal(warehouse.read(POSTINGS), [("2018-01-01", 1, 2, 5.5, None, None)])
    assert (
        warehouse.log.history(POSTINGS.process_name)
        .collect()[-1]
        .details["duplicates_dropped"]
        == "1"
    )


def test_out_of_order_delivery_is_rejected_and_reported_once(
    warehouse, deliver, delivered
):
    deliver(2, feeds.SNAPSHOT_FEED, SNAPSHOT_HEADER + "1.1.2018;1;5;20\n")
    assert loading.load_feed(warehouse, delivered(), feeds.SNAPSHOT_FEED) == []
    deliver(1, feeds.SNAPSHOT_FEED, SNAPSHOT_HEADER + "1.1.2018;1;5;10\n")
    assert loading.load_feed(warehouse, delivered(), feeds.SNAPSHOT_FEED) == [1]
    assert loading.load_feed(warehouse, delivered(), feeds.SNAPSHOT_FEED) == []
    assert_rows_equal(warehouse.read(SNAPSHOTS), [("2018-01-01", 1, 5, 20)])


def test_deduplication_keeps_last_record_across_file_splits(spark, warehouse, deliver):
    text = SNAPSHOT_HEADER + "".join(
        f"1.1.2018;{line % 3};5;{line}\n" for line in range(600)
    )
    path = deliver(1, feeds.SNAPSHOT_FEED, text)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        records_df = read_delivered_file(spark, path, feeds.SNAPSHOT_FEED, 1)
        assert records_df.select(spark_partition_id()).distinct().count() > 10
        assert [
            row.raw_record for row in records_df.orderBy("line_id").collect()[1:]
        ] == text.encode().splitlines()[1:]
        for _ in range(2):
            loading.load_file(warehouse, feeds.SNAPSHOT_FEED, path)
            assert_rows_equal(
                warehouse.read(SNAPSHOTS).select("account_rk", "balance_out"),
                [(0, 597), (1, 598), (2, 599)],
            )


@pytest.mark.parametrize(
    ("block_bytes", "line_end"), [(150, "\n"), (333, "\r\n"), (10**6, "\r")]
)
def test_quoted_line_breaks_are_preserved_across_file_splits(
    spark, warehouse, deliver, block_bytes, line_end
):
    rng = Random(block_bytes)
    expected_names = {}
    lines = [PRODUCT_HEADER.strip()]
    fragments = ["\n", "\r\n", "\r", '"', ",", "€", " ", "\n7,2018-01-01,x\n"]
    for index in range(150):
        name = "".join(
            rng.choices(fragments, k=200 if index == 140 else rng.randint(1, 6))
        )
        field = '"' + name.replace('"', '""') + '"'
        if index % 7 == 1:
            name = field = '5" nail'
        expected_names[index % 100] = name
        lines.append(f"{index % 100},2018-01-01,{field}")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        loading.load_file(
            warehouse,
            feeds.PRODUCT_FEED,
            deliver(1, feeds.PRODUCT_FEED, line_end.join(lines)),
        )
    assert_rows_equal(
        warehouse.read(PRODUCTS).select("product_rk", "product_name"),
        expected_names.items(),
    )


@pytest.mark.parametrize("max_lines", [3, 100])
def test_file_with_unclosed_quote_is_rejected(warehouse, deliver, max_lines):
    text = (
        PRODUCT_HEADER
        + '1,2018-01-01,"a\nb"\n2,2018-01-01,"open\n'
        + "3,2018-01-01,c\n" * 9
    )
    with patch.object(csv_records, "MAX_RECORD_LINES", max_lines):
        with pytest.raises(
            loading.FileRejectedError, match=r"1 bad, the first at line 4 \(shape\)"
        ):
            loading.load_file(
                warehouse, feeds.PRODUCT_FEED, deliver(1, feeds.PRODUCT_FEED, text)
            )


def test_warehouse_query_finds_deliveries_by_source_file_name(
    spark, warehouse, tmp_path
):
    warehouse.create(PRODUCTS)
    (tmp_path / "deliveries" / "1").mkdir(parents=True)
    (tmp_path / "deliveries" / "1" / "product_info.csv").write_text(
        PRODUCT_HEADER + "1,2018-01-01,loan\n"
    )
    with pytest.raises(ValueError, match="deliveries_dir"):
        load_products(spark, warehouse.root)
    assert_rows_equal(
        load_products(spark, warehouse.root, str(tmp_path / "deliveries")),
        [(1, "loan", "2018-01-01", None)],
    )


def test_text_fields_preserve_whitespace_and_special_characters(warehouse, deliver):
    path = deliver(
        1, feeds.PRODUCT_FEED, PRODUCT_HEADER + '1,2018-01-01," Šé, ""€"" "\n'
    )
    loading.load_file(warehouse, feeds.PRODUCT_FEED, path)
    assert warehouse.read(PRODUCTS).first().product_name == ' Šé, "€" '


def test_transform_runs_before_deduplication(warehouse, deliver):
    feed = replace(
        feeds.PRODUCT_FEED,
        transform=lambda df: df.withColumn("product_rk", F.abs("product_rk")),
    )
    loading.load_file(
        warehouse,
        feed,
        deliver(1, feed, PRODUCT_HEADER + "1,2018-01-01,old\n-1,2018-01-01,new\n"),
    )
    assert_rows_equal(warehouse.read(PRODUCTS), [(1, "new", "2018-01-01", None)])


def test_deal_upsert_fails_when_target_has_duplicate_keys(spark, warehouse, deliver):
    warehouse.replace(
        DEALS,
        create_dataframe(
            spark, DEALS, [{"deal_rk": 1, "effective_from_date": "2018-01-01"}] * 2
        ),
    )
    path = deliver(1, feeds.DEAL_FEED, "deal_rk,effective_from_date\n2,2018-01-01\n")
    with pytest.raises(KeyViolationError):
        loading.load_file(warehouse, feeds.DEAL_FEED, path)


def test_report_import_lists_missing_columns_and_overwrites_only_with_complete_header(
    spark, warehouse, deliver
):
    feed = feeds.FORM_101_FEED
    warehouse.replace(
        FORM_101_COPY, create_dataframe(spark, FORM_101, [("2018-01-01",)])
    )
    with pytest.raises(
        loading.FileRejectedError,
        match="missing columns: from_date, to_date, balance_out_total",
    ):
        loading.load_file(
            warehouse, feed, deliver(1, feed, ";".join(FORM_101.columns[2:-1]))
        )
    assert warehouse.read(FORM_101_COPY).count() == 1
    loading.load_file(warehouse, feed, deliver(2, feed, ";".join(FORM_101.columns)))
    assert warehouse.read(FORM_101_COPY).count() == 0
    assert [
        run.status
        for run in warehouse.log.history(FORM_101_COPY.process_name).collect()
    ] == ["SUCCESS", "ERROR"]


def test_io_error_aborts_run_and_next_run_retries_delivery(
    warehouse, deliver, delivered
):
    deliver(
        1, feeds.SNAPSHOT_FEED, SNAPSHOT_HEADER + "1.1.2018;1;5;10\n1.1.2018;2;5;10\n"
    )
    deliver(2, feeds.SNAPSHOT_FEED, SNAPSHOT_HEADER + "1.1.2018;1;5;20\n")
    with patch.object(
        Warehouse, "upsert", side_effect=OSError("disk full")
    ), pytest.raises(OSError):
        loading.load_feed(warehouse, delivered(), feeds.SNAPSHOT_FEED)
    assert loading.load_feed(warehouse, delivered(), feeds.SNAPSHOT_FEED) == []
    assert_rows_equal(
        warehouse.read(SNAPSHOTS).select("account_rk", "balance_out"),
        [(1, 20), (2, 10)],
    )
    history = warehouse.log.history(SNAPSHOTS.process_name).collect()
    assert [run.error_message for run in history] == [None, None, "disk full"]


def test_quarantine_is_idempotent_and_preserves_raw_bytes(
    warehouse, deliver, delivered
):
    deliver(
        4, feeds.PRODUCT_FEED, PRODUCT_HEADER + "1,2018-01-01,fine\n€,2018-01-01,x\n"
    )
    for _ in range(2):
        loading.quarantine_bad_records(warehouse, delivered(), [feeds.PRODUCT_FEED])
    expected_row = (
        3,
        "rd_product",
        4,
        PRODUCT_HEADER.strip(),
        b"\x80,2018-01-01,x",
        "number",
    )
    assert_rows_equal(warehouse.read(QUARANTINE), [expected_row])


def test_run_history_lists_one_run_per_file(spark, tmp_path):
    raw_records = [
        (2, b"1.1.2018;1;;"),
        (2, b"01.01.2018;1;;"),
        (2, b"1.1.2018;2;;"),
        (5, b"never"),
        (9, None),
    ]
    records = [
        (line_id, "ft_balance_f", delivery_no, SNAPSHOT_HEADER.strip(), raw)
        for line_id, (delivery_no, raw) in enumerate(raw_records)
    ]
    history_df = run_history(
        spark,
        write_tables(tmp_path, {FEED_RECORDS: [*records, (9, "f101", 3, "x", b"y")]}),
    )
    outcomes_df = history_df.selectExpr(
        "recency",
        "status",
        "rows_loaded",
        "error_message is null",
        "start_time <= end_time",
    )
    assert_rows_equal(
        outcomes_df,
        [
            (1, "SUCCESS", 0, True, True),
            (2, "ERROR", 0, False, True),
            (3, "SUCCESS", 2, True, True),
        ],
    )
