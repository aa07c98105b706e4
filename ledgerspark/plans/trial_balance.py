"""Form 101, the monthly trial balance: opening balance, turnover and closing balance per ledger account."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    isnull,
    left,
    lit,
    struct,
    when,
)

from ledgerspark.functions.accounts import (
    parse_ledger_account_key,
    is_rouble,
    signed_movement,
)
from ledgerspark.functions.dates import Period, is_in_dates
from ledgerspark.functions.money import zero_if_null, to_money, total
from ledgerspark.operators.history import (
    VALID_FROM,
    VALID_TO,
    filter_valid_during,
    select_versions,
)
from ledgerspark.operators.merge import union_all
from ledgerspark.plans.lookups import account_versions
from ledgerspark.schema import TOTAL
from ledgerspark.tables import CHART, FORM_101, FORM_101_AMOUNTS, FORM_101_MEASURES

# Chart of accounts levels above the ledger account, mapped to the prefix length of their code.
CHART_LEVELS = {"group": 3, "section": 1, "chapter": None}


def classify_accounts(
    accounts: DataFrame, chart: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Return the distinct classifications of each account in each period.

    The chapter comes from every chart version valid on the period's last day, and is null if there is none.
    """
    date_range = Period(
        min(period.first for period in periods), max(period.last for period in periods)
    )
    valid_from = col(VALID_FROM)
    valid_to = col(VALID_TO)
    active = filter_valid_during(
        account_versions(accounts, "ledger_account", "char_type", "currency_code"),
        date_range,
    ).select(
        _explode_periods(
            periods,
            lambda period: (valid_from <= period.last) & (valid_to >= period.first),
        ),
        "account_rk",
        "ledger_account",
        parse_ledger_account_key("ledger_account").alias("chart_key"),
        col("char_type").alias("characteristic"),
        is_rouble().alias("is_rub"),
    )
    chapters = select_versions(chart, CHART, "chapter").select(
        _explode_periods(
            periods, lambda period: lit(period.last).between(valid_from, valid_to)
        ),
        col("ledger_account").alias("chart_key"),
        "chapter",
    )
    classified = active.join(
        chapters.distinct(), ["from_date", "to_date", "chart_key"], "left"
    ).drop("chart_key")
    # Repartition on the join key so that this deduplication and the join with the amounts share one shuffle.
    return classified.repartition("account_rk", "from_date").distinct()


def _explode_periods(
    periods: Sequence[Period], predicate: Callable[[Period], Column]
) -> Column:
    """Return a generator column that emits a (`from_date`, `to_date`) row for each period matching `predicate`."""
    bounds = (
        when(
            predicate(period),
            struct(
                lit(period.first).alias("from_date"), lit(period.last).alias("to_date")
            ),
        )
        for period in periods
    )
    return inline(array_compact(array(*bounds)))


def compute_account_amounts(
    balances: DataFrame, turnover: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Compute the four rouble measures per account and period, reading only two days of the balance mart per period."""

    def select_measures(
        mart: DataFrame, get_range: Callable[[Period], Period], **measures: str
    ) -> DataFrame:
        from_date = coalesce(
            *(
                when(get_range(period).holds("on_date"), period.first)
                for period in periods
            )
        )
        days = [day for period in periods for day in get_range(period).days()]
        renamed = (col(column).alias(measure) for measure, column in measures.items())
        return mart.filter(is_in_dates("on_date", days)).select(
            "account_rk", from_date.alias("from_date"), *renamed
        )

    measure_dfs = [
        select_measures(
            balances,
            lambda period: Period.of_day(period.eve),
            balance_in="balance_out_rub",
        ),
        select_measures(
            turnover,
            lambda period: period,
            turn_deb="debet_amount_rub",
            turn_cre="credit_amount_rub",
        ),
        select_measures(
            balances,
            lambda period: Period.of_day(period.last),
            balance_out="balance_out_rub",
        ),
    ]
    sums = (F.sum(measure).alias(measure) for measure in FORM_101_MEASURES)
    return union_all(measure_dfs).groupBy("account_rk", "from_date").agg(*sums)


def compute_classified_amounts(
    accounts: DataFrame,
    chart: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    periods: Sequence[Period],
) -> DataFrame:
    """Join each classification to the account's full amounts. A reclassified account is counted more than once."""
    if len({day for period in periods for day in period.days()}) < sum(
        len(period.days()) for period in periods
    ):
        raise ValueError("the periods of one report must not overlap")
    amounts = compute_account_amounts(balances, turnover, periods)
    return classify_accounts(accounts, chart, periods).join(
        amounts, ["account_rk", "from_date"], "left"
    )


def aggregate_form_101(classified: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_classified_amounts` into report lines. Measures are never null."""
    sums = (
        column
        for measure in FORM_101_MEASURES
        for column in sum_by_currency_type(measure, col("is_rub"))
    )
    return classified.groupBy(
        "from_date", "to_date", "chapter", "ledger_account", "characteristic"
    ).agg(*sums)


def sum_by_currency_type(measure: str, is_rub: Column) -> list[Column]:
    """Return expressions that sum a measure over rouble accounts, foreign-currency accounts and all accounts."""
    amount = col(measure)
    amounts_by_suffix = {
        "rub": when(is_rub, amount),
        "val": when(~is_rub, amount),
        "total": amount,
    }
    return [
        to_money(total(expr)).alias(f"{measure}_{suffix}")
        for suffix, expr in amounts_by_suffix.items()
    ]


def build_account_sheet(classified: DataFrame) -> DataFrame:
    """Return account-level detail for one period's report. `class_count` > 1 flags accounts counted more than once."""
    return classified.select(
        "account_rk",
        "chapter",
        "ledger_account",
        "characteristic",
        "is_rub",
        count("*")
        .over(Window.partitionBy("account_rk", "from_date"))
        .alias("class_count"),
        *(
            to_money(zero_if_null(measure)).alias(measure)
            for measure in FORM_101_MEASURES
        ),
    )


def rollup(report: DataFrame) -> DataFrame:
    """Subtotal one period's report at each chart level, always grouping by chapter and characteristic."""
    levels = (
        struct(
            lit(name).alias("level_name"),
            left("ledger_account", lit(prefix_length)).alias("code"),
        )
        for name, prefix_length in CHART_LEVELS.items()
    )
    return (
        report.select("*", inline(array(*levels)))
        .groupBy("level_name", "chapter", "code", "characteristic")
        .agg(
            *(
                total(f"{measure}_total").alias(f"{measure}_total")
                for measure in FORM_101_MEASURES
            )
        )
    )


def find_total_mismatches(report: DataFrame) -> DataFrame:
    """Return lines whose currency subtotals don't sum to the total, or whose balances fail the roll-forward check."""
    rules = {
        measure: (
            f"{measure}_total",
            zero_if_null(f"{measure}_rub") + zero_if_null(f"{measure}_val"),
        )
        for measure in FORM_101_MEASURES
    }
    movement = signed_movement(
        zero_if_null("turn_deb_total") - zero_if_null("turn_cre_total"),
        "characteristic",
    )
    rules["roll_forward"] = (
        "balance_out_total",
        zero_if_null("balance_in_total") + movement,
    )
    checks = (
        struct(
            lit(name).alias("rule_name"),
            zero_if_null(actual).cast(TOTAL).alias("stated"),
            expected.cast(TOTAL).alias("expected"),
        )
        for name, (actual, expected) in rules.items()
    )
    return report.select(*FORM_101.key, inline(array(*checks))).filter(
        "stated != expected"
    )


def diff_report_amounts(
    old_report: DataFrame, new_report: DataFrame, order: str
) -> DataFrame:
    """Return the amounts that differ between two report versions. For duplicate lines, the last by `order` is used."""

    def pack_amounts(report: DataFrame, name: str) -> DataFrame:
        return report.select(
            *FORM_101.key, struct(order, *FORM_101_AMOUNTS).alias(name)
        )

    # `max` picks the struct with the highest `order` value, and `groupBy` treats null keys as equal.
    combined = union_all(
        [pack_amounts(old_report, "old"), pack_amounts(new_report, "new")]
    )
    paired = combined.groupBy(*FORM_101.key).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    change_kind = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("edited")
    )
    comparisons = (
        struct(
            lit(name).alias("measure"),
            change_kind.alias("change_kind"),
            col(f"old.{name}").alias("old_value"),
            col(f"new.{name}").alias("new_value"),
        )
        for name in FORM_101_AMOUNTS
    )
    return paired.select(*FORM_101.key, inline(array(*comparisons))).filter(
        "not old_value <=> new_value"
    )
