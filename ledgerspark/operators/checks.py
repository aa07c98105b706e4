"""Table profiling and key validation checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from ledgerspark.operators.merge import union_all


class KeyViolationError(ValueError):
    """Raised when a primary key contains duplicates or nulls."""


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    return union_all(
        df.select(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct non-null dates, sorted. The result is bounded by the date range, not row count."""
    return sorted(
        day for (day,) in df.select(column).distinct().collect() if day is not None
    )


def has_null(key: Sequence[str]) -> Column:
    return reduce(or_, (col(name).isNull() for name in key))


def count_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the `row_count` for each distinct key value."""
    return df.groupBy(*key).agg(count("*").alias("row_count"))


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return count_by_key(df, key).filter(col("row_count") > 1)


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return key values that are duplicated or contain a null, with their `row_count` and `has_null` flag."""
    key_counts = count_by_key(df, key).withColumn("has_null", has_null(key))
    return key_counts.filter((col("row_count") > 1) | col("has_null"))


def require_primary_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise `KeyViolationError` unless `key` is unique and non-null, a constraint that Parquet cannot enforce."""
    violation = find_key_violations(df, key).first()
    if violation:
        raise KeyViolationError(
            f"({', '.join(key)}) is not a primary key, for example: {violation.asDict()}"
        )


def find_mismatches(df: DataFrame, actual_col: str, expected_col: str) -> DataFrame:
    """Return rows where the expected value is non-null and the actual value is null or different."""
    return df.filter(
        col(expected_col).isNotNull() & ~col(actual_col).eqNullSafe(col(expected_col))
    )


def filter_not_in(df: DataFrame, source: DataFrame, column: str) -> DataFrame:
    """Return rows whose `column` value is not in `source`, following SQL's NOT IN null semantics.

    Any null in `source` makes the result empty, and nulls in `df` are kept only if `source` is empty. Uses an anti
    join because Spark's native NOT IN broadcasts the source regardless of its size.
    """
    row_count, non_null_count = source.select(count("*"), count(column)).first()
    if row_count == 0:
        return df
    if non_null_count < row_count:
        return df.limit(0)
    return df.dropna(subset=column).join(
        source.select(column).distinct(), column, "left_anti"
    )
