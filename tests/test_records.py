"""Tests for record-level validation. The malformed records are synthetic."""

from __future__ import annotations

from ledgerspark.plans.records import BLANK, parse_records
from ledgerspark.sources import feeds
from ledgerspark.tables import FEED_RECORDS
from tests.support import create_dataframe

ACCOUNT_HEADER = "data_actual_date;data_actual_end_date;account_rk;account_number;char_type;currency_rk;currency_code"


def parse(spark, feed, lines):
    rows = [
        (line_id, feed.name, 1, header, raw)
        for line_id, (header, raw) in enumerate(lines)
    ]
    return (
        parse_records(create_dataframe(spark, FEED_RECORDS, rows), feed)
        .orderBy("line_id")
        .collect()
    )


def test_reports_first_applicable_rejection_reason(spark):
    cases = [
        (ACCOUNT_HEADER + ";extra", b"x;;y;\xff;AB;1", "header"),
        (ACCOUNT_HEADER, b"x;;y;\xff;AB;1", "encoding"),
        (ACCOUNT_HEADER, b"x;;y;1;AB;1", "shape"),
        (ACCOUNT_HEADER, b"x;;y;1;AB;1;643", "date"),
        (ACCOUNT_HEADER, b"2018-1-1;;y;1;AB;1;643", "number"),
        (ACCOUNT_HEADER, b'2018-1-1;"NULL";7;1;AB;1;643', "required"),
        (ACCOUNT_HEADER, b"2018-1-1;2018-1-2;7;1;AB;1;643", "length"),
        (ACCOUNT_HEADER, "2018-1-1;2018-1-2;7;1;😀;1;643".encode(), None),
        ("nonsense", b"", BLANK),
        ("nonsense", None, BLANK),
    ]
    parsed = parse(spark, feeds.ACCOUNT_FEED, [case[:2] for case in cases])
    assert [record.reason for record in parsed] == [case[2] for case in cases]


def test_header_columns_are_matched_by_name(spark):
    lines = [
        ('"Effective_From_Date",DEAL_RK', b"2018-01-02,5"),
        ("deal_rk,effective_from_date,Deal_Rk", b"5,2018-01-02,5"),
        ("deal_rk,effective_from_date,row_seq", b"5,2018-01-02,5"),
        ("deal_rk, effective_from_date", b"5,2018-01-02"),
        ('deal_rk,"effective_from_date', b"5,2018-01-02"),
        ("deal_name", b"x"),
    ]
    valid, *invalid = parse(spark, feeds.DEAL_FEED, lines)
    assert (
        valid.reason,
        valid.deal_rk,
        valid.supplied.deal_rk,
        valid.supplied.deal_sum,
    ) == (None, 5, True, False)
    assert {record.reason for record in invalid} == {"header"}
    assert invalid[-1].missing_columns == "deal_rk, effective_from_date"


def test_currency_codes_are_normalized_before_length_check(spark):
    header = "currency_rk;data_actual_date;currency_code"
    lines = [
        (header, b"1;2018-01-01;" + code)
        for code in (b"908.0", b"047", b"NaN", b"1000", b"RUR")
    ]
    parsed = parse(
        spark,
        feeds.CURRENCY_FEED,
        [*lines, ("currency_rk;data_actual_date", b"1;2018-01-01")],
    )
    assert [record.reason or record.currency_code for record in parsed] == [
        "908",
        "47",
        "",
        "length",
        "number",
        None,
    ]
