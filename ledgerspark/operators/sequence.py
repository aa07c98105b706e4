"""Skew-aware sorting, lag/lead and running totals. Sort order is ascending, with nulls last."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from ledgerspark.operators.skew import HotKeys, find_hot_keys
from ledgerspark.scratch import ScratchDir, materialize

BUCKET_COLUMN = "_piece"
# The lower 33 bits of `monotonically_increasing_id` hold the row index within the partition.
ROW_COUNTER_MASK = (1 << 33) - 1


def ascending(order: Sequence[str]) -> list[Column]:
    return [asc_nulls_last(name) for name in order]


def build_sort_key(order: Sequence[str]) -> Column:
    """Build a struct that sorts like `ascending(order)`, for use in aggregates."""
    return struct(
        *(field for name in order for field in (col(name).isNull(), col(name)))
    )


def sort_rows(df: DataFrame, *order: str) -> DataFrame:
    """Sort by `order`, then by the remaining columns. Identical rows may be split across adjacent partitions."""
    sort_cols = [*order, *(name for name in df.columns if name not in order), "_origin"]
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*ascending(sort_cols))
        .drop("_origin")
    )


def row_number_in_partition() -> Column:
    """Return the 1-based row number within each Spark partition."""
    return monotonically_increasing_id().bitwiseAND(ROW_COUNTER_MASK) + 1


def add_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Prepend a 1-based global row number by sorting each range partition and adding the preceding row counts."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Range boundaries are sampled, so materialize the partitions before counting their rows.
    bucketed = materialize(
        sorted_df.withColumns(
            {BUCKET_COLUMN: spark_partition_id(), output_col: row_number_in_partition()}
        )
    )
    bucket_sizes = dict(bucketed.groupBy(BUCKET_COLUMN).count().collect())
    offsets = [
        0,
        *accumulate(
            bucket_sizes.get(bucket, 0)
            for bucket in range(max(bucket_sizes, default=0))
        ),
    ]
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), BUCKET_COLUMN)
    return bucketed.select((col(output_col) + offset).alias(output_col), *df.columns)


class SkewAwareWindow:
    """Window functions partitioned by `key` and sorted by `order`, with skew handling.

    A standard window sends all rows of a key to one task. This class range-partitions hot keys into buckets, runs the
    window per bucket, and uses one summary row per bucket to propagate values across bucket boundaries. Buckets are
    stored in `scratch` if given, or otherwise kept until the application exits. Without hot keys, it uses a standard
    window. Hot keys are detected automatically unless passed as `hot`.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        scratch: ScratchDir | None = None,
        hot: HotKeys | None = None,
    ) -> None:
        self.hot = find_hot_keys(df, key) if hot is None else hot
        self._key, self._order = key, order
        self._rows = df
        self._window = _window([key], order)
        if self.hot:
            self._hot_rows = self._cut(
                df.filter(self.hot.match()), scratch or ScratchDir(df.sparkSession)
            )
            self._rows = (
                df.filter(~self.hot.match())
                .withColumn(BUCKET_COLUMN, lit(0))
                .unionByName(self._hot_rows)
            )
            self._window = _window([key, BUCKET_COLUMN], order)

    def with_previous(self, column: str, output_col: str) -> DataFrame:
        """Add the value of `column` from the previous row with the same key (lag)."""
        return self._with_neighbour(column, output_col, lag=1)

    def with_next(self, column: str, output_col: str) -> DataFrame:
        """Add the value of `column` from the next row with the same key (lead)."""
        return self._with_neighbour(column, output_col, lag=-1)

    def with_running_totals(self, amounts: Mapping[str, Column]) -> DataFrame:
        """Add running totals per key, including the current row. Amounts must be non-null. Sum 1 for row numbers."""
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self._rows.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        if not self.hot:
            return df

        preceding_buckets = _window([self._key], [BUCKET_COLUMN]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        bucket_sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
        offsets = struct(
            *(F.sum(name).over(preceding_buckets).alias(name) for name in amounts)
        )
        totals = {}
        for name in amounts:
            total_type = df.schema[name].dataType
            totals[name] = (
                col(name) + coalesce(f"_carried.{name}", lit(0)).cast(total_type)
            ).cast(total_type)
        return (
            self._with_carried(df, bucket_sums, offsets)
            .withColumns(totals)
            .drop("_carried")
        )

    def _with_neighbour(self, column: str, output_col: str, lag: int) -> DataFrame:
        if not self.hot:
            return self._rows.withColumn(
                output_col, F.lag(column, lag).over(self._window)
            )

        # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
        wrapped = struct(column)
        df = self._rows.withColumn(output_col, F.lag(wrapped, lag).over(self._window))
        boundary = (max_by if lag > 0 else min_by)(
            wrapped, build_sort_key(self._order)
        ).alias("edge")
        joined = self._with_carried(
            df,
            [boundary],
            F.lag("edge", lag).over(_window([self._key], [BUCKET_COLUMN])),
        )
        return joined.withColumn(
            output_col, coalesce(output_col, "_carried")[column]
        ).drop("_carried")

    def _cut(self, hot_df: DataFrame, scratch: ScratchDir) -> DataFrame:
        # Row IDs allow identical rows to be split across buckets. Both the IDs and the sampled range boundaries
        # can change on task retry, so each is materialized before anything depends on it.
        with ScratchDir(hot_df.sparkSession) as staging:
            numbered = staging.save(
                hot_df.withColumn("_serial", monotonically_increasing_id())
            )
            sort_cols = ascending([self._key, *self._order, "_serial"])
            bucketed = numbered.repartitionByRange(
                sum(self.hot.pieces.values()), *sort_cols
            )
            return scratch.save(
                bucketed.drop("_serial").withColumn(BUCKET_COLUMN, spark_partition_id())
            )

    def _with_carried(
        self, df: DataFrame, aggregates: Sequence[Column], carry_expr: Column
    ) -> DataFrame:
        summaries = self._hot_rows.groupBy(self._key, BUCKET_COLUMN).agg(*aggregates)
        carry_df = summaries.select(self._key, BUCKET_COLUMN, carry_expr).toDF(
            "_key", "_carried_to", "_carried"
        )
        same_bucket = col(self._key).eqNullSafe(col("_key")) & (
            col(BUCKET_COLUMN) == col("_carried_to")
        )
        # Safe to broadcast: buckets are contiguous, so there is at most one summary per bucket plus one per hot key.
        # Both counts scale with the number of shuffle partitions, not the number of rows.
        return df.join(broadcast(carry_df), same_bucket, "left").drop(
            "_key", "_carried_to", BUCKET_COLUMN
        )


def _window(partition_cols: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(*ascending(order))
