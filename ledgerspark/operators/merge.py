"""Insert, update and delete operations as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from ledgerspark.operators.skew import HotKeys

# Optional struct column for partial updates, with one boolean per column indicating whether the row supplies a value.
SUPPLIED = "supplied"
# Flag column marking the rows inserted by an upsert.
INSERTED = "_inserted"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def upsert(
    target: DataFrame, updates: DataFrame, key: Sequence[str], is_small: bool = False
) -> DataFrame:
    """Insert new keys, flagged as `INSERTED`, and overwrite the supplied columns of existing keys, even with null.

    `updates` must have one row per key. Columns that it omits, or that a row's `supplied` struct marks false, are
    unchanged in existing rows and null in inserted rows. The target is not shuffled as long as Spark can broadcast
    the updates.

    Set `is_small` when the combined inputs are small to merge them in a single task without an exchange. That task
    also runs all upstream work since the last shuffle, so materialize or shuffle expensive updates first.
    """
    if not key:
        raise ValueError("an upsert needs a key")
    update_cols = [name for name in updates.columns if name not in key]
    unknown = sorted(set(update_cols) - {SUPPLIED, *target.columns})
    if unknown:
        raise ValueError(f"the target has no columns named: {', '.join(unknown)}")

    def merge_column(name: str) -> Column:
        should_overwrite = col(
            f"_new.{SUPPLIED}.{name}" if SUPPLIED in update_cols else "_new.matched"
        )
        return (
            when(should_overwrite, col(f"_new.{name}")).otherwise(col(name)).alias(name)
        )

    source = updates.select(
        *key, struct(lit(True).alias("matched"), *update_cols).alias("_new")
    )
    key, existing = list(key), target.withColumn("_known", lit(True))
    if is_small:
        joined = existing.coalesce(1).join(source.coalesce(1), key, "full")
    else:
        matched_keys = target.select(*key).join(source, key, "left_semi")
        joined = union_all(
            [
                existing.join(source, key, "left"),
                source.join(matched_keys, key, "left_anti"),
            ]
        )
    columns = (
        merge_column(name) if name in update_cols else name for name in target.columns
    )
    return joined.select(*columns, isnull("_known").alias(INSERTED))


def update_from(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Apply `assignments` to the rows that have a match in `changes`; nothing is inserted.

    `changes` must have one row per key, and its non-key column names must not collide with the target's.
    """
    joined = target.join(changes.withColumn("_matched", lit(True)), list(key), "left")
    updated = {
        name: when(col("_matched"), value).otherwise(col(name))
        for name, value in assignments.items()
    }
    return joined.withColumns(updated).select(*target.columns)


def semi_join(
    target: DataFrame,
    keys: DataFrame,
    hot: HotKeys | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Return target rows that have a match in `keys`, using null-safe equality on the shared columns.

    `condition` is an additional join predicate, which may reference the other columns of `keys`.
    """
    return _join_on_keys(target, keys, hot, condition, "left_semi")


def anti_join(
    target: DataFrame,
    keys: DataFrame,
    hot: HotKeys | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Return target rows that have no match in `keys`, the complement of `semi_join`."""
    return _join_on_keys(target, keys, hot, condition, "left_anti")


def _join_on_keys(
    target: DataFrame,
    keys: DataFrame,
    hot: HotKeys | None,
    condition: Column | None,
    how: str,
) -> DataFrame:
    if hot:
        target, keys = target.withColumn("_salt", hot.salt()), keys.withColumn(
            "_salt", hot.every_salt()
        )
    aliases = {name: f"_{name}" for name in keys.columns if name in target.columns}
    key_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return target.join(
        keys.withColumnsRenamed(aliases),
        key_conditions if condition is None else [*key_conditions, condition],
        how,
    ).drop("_salt")
