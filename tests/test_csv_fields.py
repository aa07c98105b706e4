"""Tests for CSV decoding, field splitting and value parsing. Invalid inputs are synthetic."""

from __future__ import annotations

import csv
from datetime import date
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ledgerspark.functions import csv_fields
from ledgerspark.schema import MONEY, RATE


def evaluate_column_function(spark, function, inputs):
    df = spark.createDataFrame(pa.table({"input": list(inputs)}))
    return dict(df.select("input", function(col("input"))).collect())


@pytest.mark.parametrize(
    "encoding", ["utf-8", "latin-1", "windows-1252", "windows-1251"]
)
def test_decode_text_matches_python(spark, encoding):
    def decode(raw):
        try:
            return raw.decode(encoding)
        except UnicodeDecodeError:
            return None

    inputs = [b"a" + bytes([byte]) for byte in range(256)] + [
        "П€😀".encode(),
        b"\xed\xa0\x80",
        b"\xc0\xaf",
    ]
    decoded = evaluate_column_function(
        spark, lambda raw: csv_fields.decode_text(raw, encoding), inputs
    )
    assert decoded == {raw: decode(raw) for raw in inputs}


@pytest.mark.parametrize("separator", [";", "|"])
def test_split_fields_matches_strict_csv_reader_on_all_short_lines(spark, separator):
    def split(line):
        try:
            return next(csv.reader([line], delimiter=separator, strict=True))
        except csv.Error:
            return None

    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product(f'я" {separator}', repeat=length)
    ]
    fields = evaluate_column_function(
        spark, lambda line: csv_fields.split_fields(line, separator), lines
    )
    assert fields == {line: split(line) for line in lines}


def test_split_fields_handles_very_long_quoted_field(spark):
    text = 'a "b";\n' * 50_000
    line = '1;"' + text.replace('"', '""') + '"'
    assert evaluate_column_function(
        spark, lambda column: csv_fields.split_fields(column, ";"), [line]
    ) == {line: ["1", text]}


def test_parse_date_requires_valid_date_in_feed_format(spark):
    valid = {
        "1.2.2018": date(2018, 2, 1),
        "29.02.2016": date(2016, 2, 29),
        "31.12.9999": date.max,
    }
    invalid = [
        "29.02.2018",
        "1.2.18",
        "2018-02-01",
        "1-2-2018",
        " 1.2.2018",
        "1.2.2018\n",
        "1.2.0000",
        "001.2.2018",
    ]
    parsed = evaluate_column_function(
        spark,
        lambda text: csv_fields.parse_date(text, "day.month.year"),
        [*valid, *invalid],
    )
    assert parsed == valid | dict.fromkeys(invalid)


@pytest.mark.parametrize(
    ("type_name", "good", "bad"),
    [
        (
            "int",
            {"+007": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", "1e3", " 1", "١"],
        ),
        ("bigint", {"9223372036854775807": 2**63 - 1}, ["9223372036854775808", "1L"]),
        (
            MONEY,
            {
                "0E-8": 0,
                "0e99": 0,
                "1e-999999999": 0,
                "-0.000000005": Decimal("-1e-8"),
                "1.25E+2": 125,
                ".5": 0.5,
            },
            [
                "1e15",
                "999999999999999.999999995",
                "1e999999999",
                "1,5",
                "1 000",
                "Infinity",
                "1d",
                ".",
                "0x1",
            ],
        ),
        (RATE, {"999999.99999999": Decimal("999999.99999999")}, ["1000000"]),
    ],
)
def test_parse_value_returns_null_for_malformed_or_out_of_range_numbers(
    spark, type_name, good, bad
):
    parsed = evaluate_column_function(
        spark, lambda text: csv_fields.parse_value(text, type_name), [*good, *bad]
    )
    assert parsed == good | dict.fromkeys(bad)


def test_numeric_codes_are_truncated_toward_zero(spark):
    expected = {
        "908.0": "908",
        "047": "47",
        "908.9": "908",
        "-0.5": "0",
        "9.08e2": "908",
        "1e30": "1.0E30",
    }
    assert (
        evaluate_column_function(spark, csv_fields.whole_number_text, expected)
        == expected
    )
