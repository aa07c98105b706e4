"""Interval operations and point-in-time joins for effective-dated tables.

`select_versions` renames a table's validity columns to `valid_from` and `valid_to`, both inclusive; the other
operators expect that schema. An entity has at most one version per start date, so its row count is bounded by the
date range regardless of table size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    element_at,
    explode,
    greatest,
    inline,
    isnotnull,
    last,
    lead,
    least,
    lit,
    reverse,
    sequence,
    struct,
    when,
)

from ledgerspark.functions.dates import (
    Period,
    date_array,
    date_literal,
    explode_date_range,
    is_in_dates,
)
from ledgerspark.operators.dedup import keep_last
from ledgerspark.operators.merge import union_all
from ledgerspark.operators.skew import HotKeys, salted_join
from ledgerspark.schema import Table

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def select_versions(
    df: DataFrame, table: Table, *attributes: Column | str
) -> DataFrame:
    """Select the table's entity key, its validity dates as `valid_from` and `valid_to`, and the given attributes."""
    validity = table.validity
    end = (
        coalesce(validity.end, lit(date.max))
        if validity.null_end_is_open
        else col(validity.end)
    )
    return df.select(
        validity.entity,
        col(validity.start).alias(VALID_FROM),
        end.alias(VALID_TO),
        *attributes,
    )


def drop_empty_intervals(df: DataFrame) -> DataFrame:
    """Drop versions whose end date is null or earlier than their start date."""
    return df.filter(col(VALID_FROM) <= col(VALID_TO))


def filter_valid_during(df: DataFrame, period: Period) -> DataFrame:
    """Return versions that start on or before the period's last day and end on or after its first."""
    return df.filter(
        (col(VALID_FROM) <= date_literal(period.last))
        & (col(VALID_TO) >= date_literal(period.first))
    )


def filter_valid_at(df: DataFrame, day: date) -> DataFrame:
    return filter_valid_during(df, Period.of_day(day))


def get_versions_as_of(df: DataFrame, entity: str, day: date) -> DataFrame:
    """Return each entity's attributes as of `day`. If versions overlap, use the one with the latest start date."""
    return keep_last(
        filter_valid_at(df, day).drop(VALID_TO), [entity], VALID_FROM
    ).drop(VALID_FROM)


def clip(df: DataFrame, start: Column | date, end: Column | date) -> DataFrame:
    """Clip versions to the inclusive range from `start` to `end`. Rows with a null bound are dropped."""
    start, end = (
        date_literal(bound) if isinstance(bound, date) else bound
        for bound in (start, end)
    )
    overlapping = drop_empty_intervals(df).filter(
        (start <= end) & (col(VALID_FROM) <= end) & (col(VALID_TO) >= start)
    )
    return overlapping.withColumns(
        {VALID_FROM: greatest(VALID_FROM, start), VALID_TO: least(VALID_TO, end)}
    )


def build_timeline(
    df: DataFrame, entity: str, period: Period | None = None
) -> DataFrame:
    """Build non-overlapping intervals per entity, giving precedence to the version with the latest start date.

    Each version applies until the next one starts. If it ends earlier, older versions that are still valid resume,
    newest first. Few candidates need to be tracked: a version can resume only if it ends after its successor, and a
    version that ends no earlier than all previous ones permanently supersedes them and starts a new group of nested
    intervals (`nest`).
    """
    by_start = Window.partitionBy(entity).orderBy(VALID_FROM)
    slots = drop_empty_intervals(
        filter_valid_during(df, period) if period else df
    ).select(
        entity,
        VALID_FROM,
        struct(VALID_FROM, VALID_TO, *_get_attribute_columns(df, entity)).alias("own"),
        date_sub(lead(VALID_FROM).over(by_start), 1).alias("slot_end"),
        (col(VALID_TO) > lead(VALID_TO).over(by_start)).alias("may_resume"),
        when(col(VALID_TO) >= max_previous_valid_to([entity]), col(VALID_FROM)).alias(
            "new_nest"
        ),
    )
    nest_window = (
        Window.partitionBy(entity, "nest")
        .orderBy(VALID_FROM)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    resumable = collect_list(when(col("may_resume"), col("own"))).over(nest_window)
    slots = slots.withColumn("nest", F.max("new_nest").over(by_start)).withColumn(
        "waiting", resumable
    )

    def fill_gap(acc: Column, older_version: Column) -> Column:
        covered_to = element_at(acc, -1)[VALID_TO]
        resumed = older_version.withField(VALID_FROM, date_add(covered_to, 1))
        extends_coverage = least(older_version[VALID_TO], "slot_end") > covered_to
        return when(extends_coverage, array_append(acc, resumed)).otherwise(acc)

    intervals = slots.select(
        entity,
        "slot_end",
        inline(aggregate(reverse("waiting"), array("own"), fill_gap)),
    )
    resolved = intervals.withColumn(VALID_TO, least(VALID_TO, "slot_end")).drop(
        "slot_end"
    )
    return clip(resolved, period.first, period.last) if period else resolved


def max_previous_valid_to(group_cols: Sequence[str]) -> Column:
    """Return a window expression for the maximum `valid_to` of the group's preceding rows, ordered by start date."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(VALID_FROM)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max(VALID_TO).over(preceding_window)


def merge_intervals(
    df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge adjacent or overlapping intervals within each group (gaps and islands)."""
    is_run_start = coalesce(
        datediff(VALID_FROM, max_previous_valid_to(group_cols)) > 1, lit(True)
    )
    running_window = Window.partitionBy(*group_cols).orderBy(VALID_FROM)
    return (
        df.withColumn("_run_start", when(is_run_start, col(VALID_FROM)))
        .withColumn(VALID_FROM, F.max("_run_start").over(running_window))
        .groupBy(*group_cols, VALID_FROM)
        .agg(F.max(VALID_TO).alias(VALID_TO), *aggregates)
    )


def compute_daily_totals(
    df: DataFrame, group_cols: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Sum `measures` per group and `on_date` over the rows valid on that day. Days with no valid rows are omitted.

    Only the net deltas per group and day are shuffled and accumulated, which avoids exploding input rows by day.
    """
    measures = {**measures, "_covering": lit(1)}
    by_day = Window.partitionBy(*group_cols).orderBy(VALID_FROM)
    running_totals = _compute_daily_deltas(df, group_cols, measures).select(
        *group_cols,
        VALID_FROM,
        date_sub(lead(VALID_FROM).over(by_day), 1).alias(VALID_TO),
        *(coalesce(F.sum(name).over(by_day), lit(0)).alias(name) for name in measures),
    )
    covered = running_totals.filter(col("_covering") > 0)
    return covered.select(
        explode_date_range(VALID_FROM, VALID_TO).alias("on_date"),
        *group_cols,
        *measures,
    ).drop("_covering")


def flag_covered_intervals(
    timeline: DataFrame, coverage: DataFrame, entity: str, flag_col: str
) -> DataFrame:
    """Split a `build_timeline` result at each entity's `coverage` boundaries and flag covered intervals in `flag_col`.

    Both inputs are processed as one sequence of change events, so `coverage` may contain overlaps and duplicates.
    """
    attributes = _get_attribute_columns(timeline, entity)
    start_events = timeline.select(
        entity, VALID_FROM, struct(VALID_TO, *attributes).alias("_version")
    )
    events = union_all(
        [start_events, _compute_daily_deltas(coverage, [entity], {"_covering": lit(1)})]
    )
    by_day = Window.partitionBy(entity).orderBy(VALID_FROM)
    states = events.select(
        entity,
        VALID_FROM,
        last("_version", ignorenulls=True).over(by_day).alias("_version"),
        lead(VALID_FROM).over(by_day).alias("_next"),
        (coalesce(F.sum("_covering").over(by_day), lit(0)) > 0).alias(flag_col),
    )
    intervals = states.filter(isnotnull("_version")).select(
        entity, VALID_FROM, "_version.*", flag_col, "_next"
    )
    return drop_empty_intervals(
        intervals.withColumn(VALID_TO, least(VALID_TO, date_sub("_next", 1))).drop(
            "_next"
        )
    )


def _compute_daily_deltas(
    df: DataFrame, group_cols: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Return net deltas per group and day, adding measures on `valid_from` and subtracting them on `valid_to` + 1."""
    start_delta = struct(
        VALID_FROM, *(value.alias(name) for name, value in measures.items())
    )
    day_after = date_add(VALID_TO, 1).alias(VALID_FROM)
    end_delta = struct(
        day_after, *((-value).alias(name) for name, value in measures.items())
    )
    deltas = df.select(*group_cols, inline(array(start_delta, end_delta)))
    return deltas.groupBy(*group_cols, VALID_FROM).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def _get_attribute_columns(df: DataFrame, entity: str) -> list[str]:
    return [name for name in df.columns if name not in (entity, VALID_FROM, VALID_TO)]


def explode_to_days(df: DataFrame, days: Sequence[date], date_col: str) -> DataFrame:
    """Explode each version to one row per date it covers in `days`. Suits dimensions with few entities, many versions."""
    # Explode the shorter array: open-ended versions span centuries, while single-day versions need not scan `days`.
    is_short = datediff(VALID_TO, VALID_FROM) < len(days)
    candidates = when(is_short, sequence(VALID_FROM, VALID_TO)).otherwise(
        date_array(days)
    )
    exploded = drop_empty_intervals(df).withColumn(date_col, explode(candidates))
    return exploded.filter(is_in_dates(date_col, days) & _is_valid_on(date_col)).drop(
        VALID_FROM, VALID_TO
    )


def join_versions(
    facts: DataFrame,
    versions: DataFrame,
    entity: str,
    date_col: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each fact to every version of its entity that is valid on the fact's date.

    Pass a `build_timeline` result to get at most one match. `hot` entities are salted: their facts are distributed
    across tasks and their versions are replicated to each of those tasks.
    """
    return salted_join(
        facts, versions, hot or HotKeys(entity, {}), how, _is_valid_on(date_col)
    ).drop(VALID_FROM, VALID_TO)


def _is_valid_on(date_col: str) -> Column:
    return col(date_col).between(col(VALID_FROM), col(VALID_TO))
