"""Exact decimal arithmetic on amounts. Rounding is to eight decimal places, half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from ledgerspark.schema import MONEY, RATE, TOTAL

MONEY_SCALE = 8


def to_money(amount: Column) -> Column:
    """Cast an amount to the `MONEY` type used by the marts, rounding to its scale."""
    return amount.cast(MONEY)


def zero_if_null(amount: Column | str) -> Column:
    return coalesce(amount, lit(0))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts and cast to the widest decimal type. Return 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(TOTAL)


def difference(left: str, right: str) -> Column:
    """Subtract two totals. Precision is lowered by one first, or Spark would reduce the scale to fit the carry."""
    return col(left).cast("decimal(37,8)") - col(right).cast("decimal(37,8)")


def rate_or_default(rate: Column | str) -> Column:
    """Return the exchange rate, defaulting to 1 when null so that rouble amounts are unchanged."""
    return coalesce(rate, lit(1).cast(RATE))


def in_roubles(amount: str, rate: str = "reduced_cource") -> Column:
    """Convert an amount to roubles. The result type is wider than `MONEY`, so the conversion itself cannot overflow."""
    return F.round(col(amount) * rate_or_default(rate), MONEY_SCALE)
