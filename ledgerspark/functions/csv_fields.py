"""Strict parsing of CSV bytes, fields and values. Malformed input becomes null so that callers can report it.

Spark's CSV reader and casts are too permissive for ledger data: they replace invalid bytes, tolerate malformed quotes,
trim spaces and accept partial dates.
"""

from __future__ import annotations

import codecs
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    decode,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    translate,
    try_validate_utf8,
    when,
)

NULL_TOKENS = ("", "NaN", "NULL")
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
OPEN_QUOTE_PATTERN = '"[^"]*+(?:""[^"]*+)*+'
ISO_DATE_FORMAT = "year-month-day"
DATE_PART_PATTERNS = {
    "year": "((?!0000)[0-9]{4})",
    "month": "([0-9]{1,2})",
    "day": "([0-9]{1,2})",
}


def decode_text(raw: Column, encoding: str) -> Column:
    """Decode UTF-8 or any single-byte ASCII extension that Python supports. Return null for invalid bytes."""
    if codecs.lookup(encoding).name == "utf-8":
        return try_validate_utf8(raw.cast("string"))

    # Spark supports only a few charsets, so decode as Latin-1 and then translate the characters that differ.
    latin1_text = decode(raw, "ISO-8859-1")
    char_map = {
        chr(byte): bytes([byte]).decode(encoding, errors="ignore")
        for byte in range(128, 256)
    }
    undefined_chars = "".join(char for char, decoded in char_map.items() if not decoded)
    chars_to_translate = "".join(
        char for char, decoded in char_map.items() if decoded not in ("", char)
    )
    text = latin1_text
    if chars_to_translate:
        translated = translate(
            latin1_text,
            chars_to_translate,
            "".join(char_map[char] for char in chars_to_translate),
        )
        text = when(latin1_text.rlike(f"[{chars_to_translate}]"), translated).otherwise(
            latin1_text
        )
    return (
        when(~latin1_text.rlike(f"[{undefined_chars}]"), text)
        if undefined_chars
        else text
    )


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into unquoted fields. Return null if a quoted field is not closed properly."""
    escaped_separator = re.escape(separator)
    field_pattern = _field_pattern(separator)
    prefixed_line = concat(lit(separator), line)
    return when(~line.contains('"'), split(line, escaped_separator)).when(
        prefixed_line.rlike(rf"\A(?:{field_pattern})*+\z"),
        transform(regexp_extract_all(prefixed_line, lit(field_pattern)), _unquote),
    )


def ends_inside_quotes(line: Column, separator: str) -> Column:
    """Check whether a line ends in an unclosed quoted field, meaning the record continues on the next line."""
    pattern = rf"\A(?:{_field_pattern(separator)})*+{re.escape(separator)}{OPEN_QUOTE_PATTERN}\z"
    return line.contains('"') & concat(lit(separator), line).rlike(pattern)


def _field_pattern(separator: str) -> str:
    escaped_separator = re.escape(separator)
    return f'{escaped_separator}({OPEN_QUOTE_PATTERN}"|(?!")[^{escaped_separator}]*+)'


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def null_if_missing(text: Column) -> Column:
    return when(~text.isin(*NULL_TOKENS), text)


def parse_date(text: Column, date_format: str = ISO_DATE_FORMAT) -> Column:
    """Read a date in a form such as "day.month.year". Years have four digits, days and months one or two."""
    pattern = "".join(
        DATE_PART_PATTERNS.get(part) or re.escape(part)
        for part in re.split("(year|month|day)", date_format)
    )
    part_order = sorted(DATE_PART_PATTERNS, key=date_format.index)
    iso_replacement = "-".join(
        f"${part_order.index(part) + 1}" for part in DATE_PART_PATTERNS
    )
    iso_text = (
        text
        if date_format == ISO_DATE_FORMAT
        else regexp_replace(text, pattern, iso_replacement)
    )
    return when(text.rlike(rf"\A{pattern}\z"), iso_text.try_cast("date"))


def parse_integer(text: Column, type_name: str = "bigint") -> Column:
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def is_number(text: Column) -> Column:
    return text.rlike(DECIMAL_PATTERN)


def parse_decimal(text: Column, type_name: str) -> Column:
    """Parse a number, with or without an exponent, and round it to the type's scale."""
    # A direct cast rejects 0E+99 and computes a huge power of ten for 1E-99999999, although both round to zero.
    rounds_to_zero = F.abs(text.try_cast("double")) < 1e-40
    return when(
        is_number(text), when(rounds_to_zero, "0").otherwise(text).try_cast(type_name)
    )


def parse_value(
    text: Column, type_name: str, date_format: str = ISO_DATE_FORMAT
) -> Column:
    """Parse a field as the given Spark SQL type."""
    if type_name == "date":
        return parse_date(text, date_format)
    if type_name in ("int", "bigint"):
        return parse_integer(text, type_name)
    if type_name.startswith("decimal"):
        return parse_decimal(text, type_name)
    return text.try_cast(type_name)


def whole_number_text(text: Column) -> Column:
    """Normalize a numeric code by dropping its fraction and leading zeros: "908.0" -> "908", "047" -> "47"."""
    number = text.try_cast("double")
    return coalesce(number.try_cast("bigint").cast("string"), number.cast("string"))
