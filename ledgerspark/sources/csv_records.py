"""Splittable CSV record reader that supports line breaks in quoted fields.

A task that starts mid-file cannot tell whether it is inside quotes. Each block therefore computes its end state for
both possible start states, and a sequential pass over the block summaries resolves each block's actual start state.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    decode,
    encode,
    endswith,
    expr,
    from_json,
    get,
    inline,
    last,
    length,
    lit,
    row_number,
    struct,
    substring,
    when,
)

from ledgerspark.functions.csv_fields import ends_inside_quotes
from ledgerspark.operators.sequence import row_number_in_partition
from ledgerspark.storage import Storage

# Stops an unclosed quote from consuming the rest of the file. A record cut off at this limit is malformed.
MAX_RECORD_LINES = 100_000
# Maps each byte to a distinct character, so decoding is lossless.
BYTE_PRESERVING_ENCODING = "ISO-8859-1"
BLOCK_STARTS_SCHEMA = "array<struct<block bigint, lines_before bigint, starts_inside int, last_end bigint>>"


def read_records(spark: SparkSession, file: str, separator: str) -> DataFrame:
    """Read CSV records as `raw_record` bytes, stripping record terminators but keeping quoted line breaks.

    `line_id` increases monotonically through the file. If the file has a single block or any multiline record, it is
    the record's starting line number. Files without multiline records are read without a shuffle.
    """
    storage = Storage(spark, file)
    bytes_after_header = storage.bytes_at(file, len(storage.first_line(file)), 2)
    line_sep = (
        "\r"
        if bytes_after_header.startswith(b"\r") and bytes_after_header != b"\r\n"
        else "\n"
    )
    lines_df = spark.read.text(file, lineSep=line_sep).select(
        col("_metadata.file_block_start").alias("block"),
        row_number_in_partition().alias("line"),
        col("value").cast("binary"),
    )
    if lines_df.filter(
        _line_ends_inside_quotes(separator, starts_inside=False)
    ).isEmpty():
        records_df = lines_df.selectExpr("block + line as line_id", "value")
    else:
        records_df = _merge_multiline_records(
            _with_quote_states(lines_df, separator), line_sep
        )
    trimmed = substring(
        "value", 1, length("value") - endswith("value", lit(b"\r")).cast("int")
    )
    return records_df.select("line_id", trimmed.alias("raw_record"))


def _line_ends_inside_quotes(separator: str, starts_inside: bool) -> Column:
    return ends_inside_quotes(
        concat(lit('"' * starts_inside), decode("value", BYTE_PRESERVING_ENCODING)),
        separator,
    )


def _with_quote_states(lines_df: DataFrame, separator: str) -> DataFrame:
    """Add an `ends_record` array with one flag per block start state: outside quotes (0) and inside quotes (1).

    Each line preserves, toggles or unconditionally sets the quote state. The state after a line is therefore the last
    state that was set, or the block's start state if none was, with all subsequent toggles applied.
    """
    block_window = Window.partitionBy("block").orderBy("line")
    from_outside, from_inside = (
        _line_ends_inside_quotes(separator, starts_inside)
        for starts_inside in (False, True)
    )
    states_df = (
        lines_df.withColumns({"from_outside": from_outside, "from_inside": from_inside})
        .withColumn(
            "flips",
            count_if(expr("from_outside and not from_inside")).over(block_window),
        )
        .withColumn(
            "set_to",
            expr("if(from_outside = from_inside, int(from_outside) - flips, null)"),
        )
        .withColumn("set_to", last("set_to", ignorenulls=True).over(block_window))
    )
    ends_record = expr(
        "transform(array(0, 1), state -> (flips + coalesce(set_to, state)) % 2 = 0)"
    )
    line_in_block = row_number().over(block_window)
    return states_df.select(
        "block", line_in_block.alias("line"), "value", ends_record.alias("ends_record")
    )


def _merge_multiline_records(lines_df: DataFrame, line_sep: str) -> DataFrame:
    last_ends = array(
        *(F.max(when(col("ends_record")[state], col("line"))) for state in (0, 1))
    )
    block_summaries = (
        lines_df.groupBy("block")
        .agg(count("*").alias("lines"), last_ends.alias("last_ends"))
        .collect()
    )
    block_starts = from_json(
        lit(json.dumps(list(_compute_block_starts(block_summaries)))),
        BLOCK_STARTS_SCHEMA,
    )
    # Small enough to broadcast: one narrow row per file block.
    block_starts_df = broadcast(
        lines_df.sparkSession.range(1).select(inline(block_starts))
    )

    preceding_window = (
        Window.partitionBy("block")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    line_no = col("lines_before") + col("line")
    record_start = (
        coalesce(
            F.max(when(get("ends_record", "starts_inside"), line_no)).over(
                preceding_window
            ),
            "last_end",
        )
        + 1
    )
    line_id = when(line_no - record_start < MAX_RECORD_LINES, record_start).otherwise(
        line_no
    )
    numbered_df = lines_df.join(block_starts_df, "block").select(
        line_id.alias("line_id"), line_no.alias("number"), "value"
    )
    record_lines = array_sort(
        collect_list(
            struct("number", decode("value", BYTE_PRESERVING_ENCODING).alias("text"))
        )
    )["text"]
    return numbered_df.groupBy("line_id").agg(
        encode(array_join(record_lines, line_sep), BYTE_PRESERVING_ENCODING).alias(
            "value"
        )
    )


def _compute_block_starts(block_summaries: Iterable[Row]) -> Iterator[dict[str, int]]:
    """Yield each block's line offset, initial quote state and the last preceding line that ended a record."""
    lines_before = starts_inside = last_end = 0
    for block, line_count, last_ends in sorted(block_summaries):
        yield {
            "block": block,
            "lines_before": lines_before,
            "starts_inside": starts_inside,
            "last_end": last_end,
        }
        if last_end_in_block := last_ends[starts_inside]:
            last_end = lines_before + last_end_in_block
        lines_before += line_count
        starts_inside = int(last_end < lines_before)
