"""Deduplication to one complete row per key. Null keys compare as equal.

Implemented as aggregations, so map-side partial aggregation limits even a heavily duplicated key to one shuffled
row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct


def keep_first(df: DataFrame, key: Sequence[str], order: Column | str) -> DataFrame:
    """Keep the row with the lowest `order` value for each key. Nulls sort first."""
    return _deduplicate(df, key, lambda row: min_by(row, struct(order)))


def keep_last(df: DataFrame, key: Sequence[str], order: Column | str) -> DataFrame:
    """Keep the row with the highest `order` value for each key."""
    return _deduplicate(df, key, lambda row: max_by(row, struct(order)))


def keep_any(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per key when there is no ordering column.

    Selects the maximum row, compared column by column, so the result is deterministic and prefers non-null values.
    """
    return _deduplicate(df, key, F.max)


def find_dropped_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct rows that `keep_any` drops, with their `removed_count` and `differs_from_kept` flag."""
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("removed_count"))
    deduplicated = keep_any(df, key).withColumn("removed_count", lit(-1))
    groups = row_counts.unionByName(deduplicated).groupBy(*df.columns)
    removed = groups.agg(
        F.sum("removed_count").alias("removed_count"),
        (count("*") == 1).alias("differs_from_kept"),
    )
    return removed.filter(col("removed_count") > 0)


def _deduplicate(
    df: DataFrame, key: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in key]
    if not non_key_cols:
        return df.distinct()
    deduplicated = df.groupBy(*key).agg(agg_func(struct(*non_key_cols)).alias("_kept"))
    return deduplicated.select(
        *(name if name in key else f"_kept.{name}" for name in df.columns)
    )
