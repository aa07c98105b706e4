"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) is not sufficient here. It measures skew in compressed bytes, which misses large numbers
of identical rows, and it skips skew handling when either side of a join reuses an earlier shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
)

MIN_ROWS_SETTING = "spark.ledgerspark.hotKey.minRows"
DEFAULT_MIN_ROWS = 100_000
# Target number of sampled rows for a key at the minimum hot key size.
SAMPLED_ROWS_PER_HOT_KEY = 500
# Keep buckets much smaller than a partition so that several can hash to the same partition without overloading it.
BUCKETS_PER_PARTITION = 8


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a `column`. `pieces` maps each key to the number of buckets to split its rows into."""

    column: str
    pieces: Mapping[object, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def named(self, column: str) -> HotKeys:
        """Return the same hot keys for a different column."""
        return HotKeys(column, self.pieces)

    def match(self) -> Column:
        """Return a predicate matching hot keys. It never evaluates to null, since a null key can also be hot."""
        is_hot = col(self.column).isin(
            [value for value in self.pieces if value is not None]
        )
        return when(col(self.column).isNull(), None in self.pieces).otherwise(is_hot)

    def salt(self, spread_by: Column | None = None) -> Column:
        """Return the row's salt bucket, or 0 if its key is not hot.

        By default the salt comes from the partition ID, preserving the current distribution. Unlike a hash, this can
        separate identical rows, and unlike a random number it is stable across task retries.
        """
        return pmod(
            spark_partition_id() if spread_by is None else spread_by,
            self._piece_count(),
        )

    def every_salt(self) -> Column:
        """Explode to one row per salt bucket of the row's key, to replicate the small side of a salted join."""
        return explode(sequence(lit(0), self._piece_count() - 1))

    def _piece_count(self) -> Column:
        key = col(self.column)
        num_buckets = when(key.isNull(), self.pieces.get(None, 1))
        if non_null_keys := [value for value in self.pieces if value is not None]:
            counts = map_from_arrays(
                lit(non_null_keys), lit([self.pieces[value] for value in non_null_keys])
            )
            num_buckets = num_buckets.when(
                key.isin(non_null_keys), try_element_at(counts, key)
            )
        return num_buckets.otherwise(1)


def find_hot_keys(df: DataFrame, column: str) -> HotKeys:
    """Find keys whose row count exceeds both the configured minimum and the average shuffle partition size.

    There are never more hot keys than shuffle partitions. Counts are estimated from a sample of the key column and
    affect only the query plan, not the results.
    """
    spark = df.sparkSession
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / _get_min_hot_key_rows(spark))
    key_counts = (
        df.select(column)
        .sample(fraction, seed=1)
        .rollup(column)
        .agg((count("*") / fraction).alias("size"), grouping(column).alias("is_total"))
    )
    # Without this filter, every task would report its own largest keys, however small they are.
    candidates = key_counts.filter(
        (col("is_total") == 1) | (col("size") > _get_min_hot_key_rows(spark))
    )
    top_keys = candidates.orderBy(desc("is_total"), desc("size")).take(
        get_shuffle_partitions(spark) + 1
    )
    return _select_hot_keys(
        spark, column, top_keys[1:], total=top_keys[0]["size"] if top_keys else 0
    )


def find_hot_keys_from_counts(df: DataFrame, column: str, count_col: str) -> HotKeys:
    """Like `find_hot_keys`, but for pre-aggregated input: one row per key, with its row count in `count_col`."""
    spark = df.sparkSession
    candidates = df.select(column, col(count_col).alias("size")).filter(
        col("size") > _get_min_hot_key_rows(spark)
    )
    top_keys = candidates.orderBy(desc("size")).take(get_shuffle_partitions(spark))
    return _select_hot_keys(
        spark,
        column,
        top_keys,
        total=df.agg(F.sum(count_col)).first()[0] if top_keys else 0,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a non-skewed key into the session's full shuffle partition count, ahead of consecutive sorts.

    The explicit count stops AQE from coalescing partitions by compressed size. Amount columns use many times that
    size in memory, and do so again in every sort or aggregation that shares the shuffle.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), key)


def _get_min_hot_key_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))


def _select_hot_keys(
    spark: SparkSession, column: str, top_keys: Sequence[Row], total: float
) -> HotKeys:
    threshold = max(_get_min_hot_key_rows(spark), total / get_shuffle_partitions(spark))
    hot = (row for row in top_keys if row["size"] > threshold)
    return HotKeys(
        column,
        {
            row[column]: math.ceil(BUCKETS_PER_PARTITION * row["size"] / threshold)
            for row in hot
        },
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    hot: HotKeys,
    how: str = "inner",
    where: Column | None = None,
    spread_by: Column | None = None,
) -> DataFrame:
    """Join on `hot.column` and `where`, salting hot keys in `facts` and replicating their `lookup` rows per bucket."""
    conditions = [col(hot.column) == col("_key")] + ([] if where is None else [where])
    if hot:
        facts = facts.withColumn("_salt", hot.salt(spread_by))
        lookup = lookup.withColumn("_copy", hot.every_salt())
        conditions.append(col("_salt") == col("_copy"))
    return facts.join(
        lookup.withColumnRenamed(hot.column, "_key"), conditions, how
    ).drop("_key", "_salt", "_copy")
