"""Reporting periods and calendar expressions. Nothing here depends on the session's time zone."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    expr,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    sequence,
    trunc,
    year,
)

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"the period {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a range such as "2018-01-01..2018-01-31", or a single date."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last or first))

    @classmethod
    def of_day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def spanning(cls, days: Collection[date]) -> Period | None:
        """Return the shortest period containing all of `days`, or None if `days` is empty."""
        return cls(min(days), max(days)) if days else None

    @classmethod
    def month_before(cls, reporting_date: date) -> Period:
        """Return the month covered by a report dated `reporting_date`, e.g. January for 1 February."""
        previous_month_end = reporting_date.replace(day=1) - ONE_DAY
        first = previous_month_end.replace(
            day=min(reporting_date.day, previous_month_end.day)
        )
        return cls(first, reporting_date - ONE_DAY)

    @property
    def eve(self) -> date:
        """The day before the period starts. Its closing balances are the period's opening balances."""
        return self.first - ONE_DAY

    def days(self) -> list[date]:
        return [
            self.first + ONE_DAY * offset
            for offset in range((self.last - self.first).days + 1)
        ]

    def months(self) -> list[Period]:
        """Split the period at calendar month boundaries."""
        return [
            Period.spanning(list(days))
            for _, days in groupby(self.days(), lambda day: day.replace(day=1))
        ]

    def holds(self, date_column: str) -> Column:
        return col(date_column).between(
            date_literal(self.first), date_literal(self.last)
        )


def date_literal(day: date) -> Column:
    """Build a date literal that is safe for values from source data. `F.lit` fails on a mistyped year such as 0218."""
    return expr(_format_date_literals([day]))


def is_in_dates(date_column: str, days: Collection[date]) -> Column:
    """Build an IN predicate on `days` that supports partition and Parquet row group pruning."""
    return (
        expr(f"{date_column} in ({_format_date_literals(days)})")
        if days
        else lit(False)
    )


def date_array(days: Collection[date]) -> Column:
    return expr(f"cast(array({_format_date_literals(days)}) as array<date>)")


def _format_date_literals(days: Collection[date]) -> str:
    """Format dates as SQL literals, so a long list needs one JVM call instead of several per date."""
    return ", ".join(f"date '{day}'" for day in sorted(days))


def explode_date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Generate one row per day from `start_date` to `end_date` inclusive. Requires `start_date <= end_date`."""
    return explode(sequence(start_date, end_date, expr("interval 1 day")))


def day_count(start_date: Column | str, end_date: Column | str) -> Column:
    return (datediff(end_date, start_date) + 1).cast("bigint")


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def hour_start(column: str) -> Column:
    """Truncate a local timestamp to the hour. `date_trunc` would apply the session time zone and its DST transitions."""
    return make_timestamp_ntz(
        year(column), month(column), F.day(column), hour(column), lit(0), lit(0)
    )
