"""Reconcile the closing balance of each Form 101 line with its opening balance plus turnover.

The report includes an account's full monthly amounts under every classification it had, while its balance uses the
account version valid on each day. Three reconciling items explain the entire difference:

- dropped: a balance that is not carried forward to a day on which the account has no valid version or no known type
- lost: the turnover on those days
- flipped: the turnover on days with the opposite account type, which has the opposite sign and so counts twice
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from ledgerspark.functions.accounts import (
    ASSET,
    LIABILITY,
    has_known_type,
    signed_movement,
)
from ledgerspark.functions.dates import Period, month_start
from ledgerspark.functions.money import to_money, total
from ledgerspark.operators.history import VALID_FROM, VALID_TO, explode_to_days
from ledgerspark.operators.merge import union_all
from ledgerspark.plans.balances import (
    compute_balance_spans,
    dropped_balances,
    compute_net_debits,
)
from ledgerspark.plans.lookups import with_account
from ledgerspark.plans.trial_balance import compute_classified_amounts
from ledgerspark.scratch import materialize
from ledgerspark.tables import FORM_101


def reconcile_report_lines(
    opening: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    chart: DataFrame,
    period: Period,
) -> DataFrame:
    """Return the asset and liability lines for each month of the period, with the three reconciling items in roubles.

    In every row, closing = opening + `net_turnover` - `dropped_rub` - `lost_turnover` - 2 * `flipped_turnover`.
    """
    spans = materialize(compute_balance_spans(opening, turnover, accounts, period))
    months = period.months()
    balances = union_all(
        [opening, explode_to_days(spans, [month.last for month in months], "on_date")]
    )
    classified = compute_classified_amounts(
        accounts, chart, balances, turnover, months
    ).filter(has_known_type("characteristic"))
    reconciled = classified.join(
        _compute_reconciling_items(opening, spans, turnover, accounts, period),
        ["account_rk", "from_date"],
        "left",
    )

    def sum_movement(net_debit: Column) -> Column:
        return total(signed_movement(net_debit, "characteristic"))

    flipped_net_debit = when(
        col("characteristic") == ASSET, col("as_liability")
    ).otherwise(col("as_asset"))
    return reconciled.groupBy(*FORM_101.key).agg(
        to_money(total("balance_in")).alias("balance_in_total"),
        sum_movement(col("net_debit")).alias("net_turnover"),
        total("dropped").alias("dropped_rub"),
        sum_movement(col("as_neither")).alias("lost_turnover"),
        sum_movement(flipped_net_debit).alias("flipped_turnover"),
        to_money(total("balance_out")).alias("balance_out_total"),
    )


def _compute_reconciling_items(
    opening: DataFrame,
    spans: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    period: Period,
) -> DataFrame:
    """Sum dropped balances and net debits per account and month, splitting net debits by each day's account type."""
    # Include opening balances, which can be dropped on the first day of the period.
    opening_spans = opening.withColumns(
        {VALID_FROM: col("on_date"), VALID_TO: col("on_date")}
    )
    dropped = dropped_balances(union_all([spans, opening_spans]), period)
    events = [
        dropped.selectExpr("account_rk", "last_date + 1 as on_date", "balance_out_rub"),
        with_account(
            compute_net_debits(turnover), accounts, period.days(), "char_type"
        ),
    ]
    conditions = {
        "net_debit": lit(True),
        "as_asset": col("char_type") == ASSET,
        "as_liability": col("char_type") == LIABILITY,
        "as_neither": ~has_known_type().eqNullSafe(True),
    }
    from_date = greatest(month_start("on_date"), lit(period.first)).alias("from_date")
    sums = (
        F.sum(when(condition, col("net_debit_rub"))).alias(name)
        for name, condition in conditions.items()
    )
    return (
        union_all(events)
        .groupBy("account_rk", from_date)
        .agg(F.sum("balance_out_rub").alias("dropped"), *sums)
    )
