"""Parse, validate and deduplicate raw feed records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    format_string,
    isnotnull,
    isnull,
    last,
    length,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from ledgerspark.functions.csv_fields import (
    decode_text,
    is_number,
    null_if_missing,
    parse_value,
    split_fields,
)
from ledgerspark.operators.merge import SUPPLIED, union_all
from ledgerspark.sources.feeds import Feed, LoadMode
from ledgerspark.tables import QUARANTINE

# The `reason` for a null or empty record, which counts as neither valid nor bad but shows that its file exists.
BLANK = "blank"
VALIDATION_COLUMNS = ("delivery_no", "reason", "missing_columns")


def parse_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's raw records, each against its own header, in a single pass without a shuffle.

    Adds the feed's typed columns, `supplied` flags for the columns present in the header, `missing_columns` for the
    required columns absent from it, and the validation error `reason`. The first failing check is reported:

    - header: column names are duplicated or unknown, or a required column is missing
    - encoding: the bytes are invalid in the feed's encoding
    - shape: a quoted field is malformed, or the field count differs from the header's
    - date, number: a field cannot be parsed as its column's type
    - required: a required value is null
    - length: a string exceeds its column's maximum length
    """
    lines = _with_header_positions(records.filter(col("feed") == feed.name), feed)
    tokenized = lines.withColumn(
        "_line", decode_text(col("raw_record"), feed.encoding)
    ).withColumns(
        {
            "_decoded": isnotnull("_line"),
            "_fields": split_fields(col("_line"), feed.separator),
        }
    )
    extracted = tokenized.selectExpr(
        "*", *(f"get(_fields, _at_{name} - 1) as _text_{name}" for name in feed.columns)
    )
    cleaned = extracted.withColumns(
        {
            f"_text_{name}": null_if_missing(col(f"_text_{name}"))
            for name in feed.columns
        }
    )
    typed = cleaned.withColumns(
        {
            field.name: parse_value(
                col(f"_text_{field.name}"), field.type, feed.date_form
            )
            for field in feed.fields
        }
    )
    validated = typed.withColumn("reason", _parse_error_reason(feed))
    parsed = validated.selectExpr(
        *records.columns, *feed.columns, SUPPLIED, "missing_columns", "reason"
    )
    if feed.transform:
        parsed = parsed.transform(feed.transform)
    # Exploding a single-element array blocks predicate pushdown on `reason`. A pushed-down filter would repeat the
    # parsing for every value that `reason` references.
    return parsed.withColumn(
        "reason", explode(array(coalesce("reason", _constraint_error_reason(feed))))
    )


def _with_header_positions(records: DataFrame, feed: Feed) -> DataFrame:
    """Add each column's header position as `_at_<name>` (0 if absent), plus the derived header validation columns.

    Processing the header first also halves the size of Spark's generated methods, which the JVM does not JIT-compile
    once they grow too large.
    """
    lowercased = records.withColumn("_header", lower("header_line"))
    with_positions = lowercased.withColumn(
        "_names", split_fields(col("_header"), feed.separator)
    ).selectExpr(
        *records.columns,
        "size(_names) as _width",
        *(
            f"int(array_position(_names, '{name}')) as _at_{name}"
            for name in feed.columns
        ),
    )
    supplied_sql = ", ".join(f"_at_{name} > 0 as {name}" for name in feed.columns)
    missing_sql = ", ".join(
        f"if(_at_{name} > 0, null, '{name}')" for name in feed.required_headers
    )
    known_count_sql = " + ".join(f"int(_at_{name} > 0)" for name in feed.columns)
    return with_positions.selectExpr(
        "*",
        f"struct({supplied_sql}) as {SUPPLIED}",
        f"nullif(concat_ws(', ', array({missing_sql})), '') as missing_columns",
        f"ifnull(_width = {known_count_sql}, false) as _names_known_and_unique",
    )


def _parse_error_reason(feed: Feed) -> Column:
    def has_parse_error(names: Iterable[str]) -> Column:
        return _any(
            expr(f"_text_{name} is not null and {name} is null") for name in names
        )

    date_columns = [field.name for field in feed.fields if field.type == "date"]
    numeric_columns = [field.name for field in feed.fields if field.is_numeric]
    has_invalid_numeric_text = _any(~is_number(col(name)) for name in feed.numeric_text)
    return (
        when(expr("ifnull(length(raw_record), 0) = 0"), BLANK)
        .when(
            expr("not _names_known_and_unique or missing_columns is not null"), "header"
        )
        .when(expr("not _decoded"), "encoding")
        .when(expr("_fields is null or size(_fields) != _width"), "shape")
        .when(has_parse_error(date_columns), "date")
        .when(has_parse_error(numeric_columns) | has_invalid_numeric_text, "number")
    )


def _constraint_error_reason(feed: Feed) -> Column:
    is_missing_required = _any(isnull(name) for name in feed.required_values)
    exceeds_max_length = _any(
        length(field.name) > field.max_length
        for field in feed.fields
        if field.max_length
    )
    return when(is_missing_required, "required").when(exceeds_max_length, "length")


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def is_valid_record() -> Column:
    return col("reason").isNull()


def is_bad_record() -> Column:
    return col("reason") != BLANK


def get_bad_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's bad records in raw form, with the validation error reason."""
    return (
        parse_records(records, feed).filter(is_bad_record()).select(*QUARANTINE.columns)
    )


def deduplicate(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate each file, keeping the last record per key, or the distinct records if the table has no key.

    `copies` is the number of input records that a row represents. Bad and blank records are only counted, so each file
    keeps one row per reason. Feeds in `MIRROR` mode are not deduplicated.
    """
    if feed.mode is LoadMode.MIRROR:
        return skip_deduplication(parsed, feed)
    dedup_key = feed.table.key or feed.columns
    grouped = parsed.groupBy(
        *VALIDATION_COLUMNS,
        *(expr(f"if(reason is null, {name}, null) as {name}") for name in dedup_key),
    )
    aggregates = [count("*").alias("copies"), F.min("line_id").alias("first_line_id")]
    if not feed.table.key:
        return grouped.agg(*aggregates)
    last_record = max_by(struct(*feed.value_columns, SUPPLIED), "line_id").alias(
        "_last"
    )
    return grouped.agg(*aggregates, last_record).select("*", "_last.*").drop("_last")


def skip_deduplication(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return all records in the output format of `deduplicate`, without a shuffle."""
    return parsed.selectExpr(
        *VALIDATION_COLUMNS, "1L as copies", "line_id as first_line_id", *feed.columns
    )


def summarize_files(deduplicated: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per file with its record counts, its `days` and its rejection reason (`refusal`), if any."""
    copies = col("copies")
    first_error = F.min(when(is_bad_record(), struct("first_line_id", "reason")))
    file_stats = deduplicated.groupBy("delivery_no").agg(
        F.sum(when(is_valid_record() | is_bad_record(), copies).otherwise(0)).alias(
            "record_count"
        ),
        count_if(is_valid_record()).alias("kept_count"),
        F.sum(when(is_bad_record(), copies).otherwise(0)).alias("bad_count"),
        first_error.alias("fault"),
        F.max("missing_columns").alias("missing_columns"),
        collect_set(
            when(is_valid_record(), expr(feed.table.day_column or "date(null)"))
        ).alias("days"),
    )
    has_bad_records = col("bad_count") > 0
    record_error = format_string(
        "%d bad, the first at line %d (%s)",
        "bad_count",
        "fault.first_line_id",
        "fault.reason",
    )
    header_error = concat(lit("missing columns: "), "missing_columns")
    # In `MIRROR` mode a file with no records truncates the table, so its header must still have all required columns.
    is_rejected = (
        has_bad_records | header_error.isNotNull()
        if feed.mode is LoadMode.MIRROR
        else has_bad_records
    )
    return file_stats.select(
        lit(feed.name).alias("feed"),
        "delivery_no",
        "record_count",
        "kept_count",
        (col("record_count") - col("bad_count") - col("kept_count")).alias(
            "duplicate_count"
        ),
        when(
            is_rejected,
            concat_ws("; ", when(has_bad_records, record_error), header_error),
        ).alias("refusal"),
        "days",
    )


def summarize_deliveries(records: Mapping[Feed, DataFrame]) -> DataFrame:
    """Summarize every file in each feed's raw records without loading it."""
    return union_all(
        summarize_files(deduplicate(parse_records(raw, feed), feed), feed)
        for feed, raw in records.items()
    )


def compute_upsert_changes(
    target: DataFrame, updates: DataFrame, feed: Feed
) -> DataFrame:
    """Return the inserts and updates from upserting each file's deduplicated records into `target` in delivery order.

    All files are compared in a single pass: a column's previous value is the last one supplied for that key. A key has
    at most one row per file, so window partition size is bounded by the number of deliveries.
    """
    key_columns = feed.table.key
    value_columns = feed.value_columns
    versions = union_all(
        [
            target.select(
                *key_columns, *(struct(name).alias(name) for name in value_columns)
            ),
            updates.select(
                *key_columns,
                "delivery_no",
                *(_wrap_if_supplied(name).alias(name) for name in value_columns),
            ),
        ]
    )
    key_window = Window.partitionBy(*key_columns).orderBy(
        asc_nulls_first("delivery_no")
    )
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)

    def get_name_if_changed(name: str) -> Column:
        previous = last(name, ignorenulls=True).over(preceding_window)
        return when(
            col(name).isNotNull() & ~col(name)[name].eqNullSafe(previous[name]), name
        )

    compared = versions.select(
        "delivery_no",
        *key_columns,
        when(count("*").over(preceding_window) == 0, "insert")
        .otherwise("update")
        .alias("change_kind"),
        concat_ws(",", *map(get_name_if_changed, value_columns)).alias(
            "changed_columns"
        ),
    )
    is_update = col("change_kind") == "update"
    changes = compared.filter(
        col("delivery_no").isNotNull() & ~(is_update & (col("changed_columns") == ""))
    )
    return changes.withColumn(
        "changed_columns", when(is_update, col("changed_columns"))
    )


def _wrap_if_supplied(name: str) -> Column:
    """Wrap a supplied value in a struct to distinguish an explicit null from an omitted column."""
    return when(col(f"{SUPPLIED}.{name}"), struct(name))
