"""Account statements and posting-level checks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    getbit,
    isnull,
    lit,
    sequence,
    unix_date,
    when,
)

from ledgerspark.functions.dates import Period, month_start
from ledgerspark.functions.money import (
    difference,
    in_roubles,
    zero_if_null,
    to_money,
    total,
)
from ledgerspark.operators.checks import collect_distinct_dates
from ledgerspark.operators.history import (
    get_versions_as_of,
    join_versions,
    explode_to_days,
)
from ledgerspark.operators.sequence import SkewAwareWindow
from ledgerspark.operators.skew import find_hot_keys
from ledgerspark.plans.lookups import (
    PostingLookups,
    account_versions,
    get_rate_versions,
)
from ledgerspark.plans.turnover import DEBIT, compute_daily_sums, posting_legs
from ledgerspark.schema import TOTAL
from ledgerspark.tables import DISTINCT_POSTINGS

STATEMENT_ORDER = ("oper_date", "received_at", "side", "counter_account_rk", "amount")
# The usable bits of a signed 64-bit integer, and the maximum overlap that keeps each day in at most two blocks.
DAY_BITMAP_SIZE = 63
MAX_REVERSAL_DAYS = 31


def convert_legs_to_roubles(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Convert each leg using every account and rate version valid on its date. Overlapping versions duplicate legs."""
    legs = posting_legs(postings)
    versions = account_versions(accounts, "account_number", "currency_rk")
    enriched_legs = join_versions(
        legs, versions, "account_rk", "oper_date", hot=find_hot_keys(legs, "account_rk")
    )
    daily_rates = explode_to_days(
        get_rate_versions(rates),
        collect_distinct_dates(postings, "oper_date"),
        "oper_date",
    )
    return enriched_legs.join(daily_rates, ["currency_rk", "oper_date"], "left").select(
        "oper_date",
        "account_rk",
        "side",
        "amount",
        "account_number",
        "currency_rk",
        "reduced_cource",
        to_money(in_roubles("amount")).alias("amount_rub"),
    )


def build_account_statements(postings: DataFrame) -> DataFrame:
    """Number each account's legs and add running debits minus credits. Hot accounts are split across tasks."""
    legs = posting_legs(postings).select("account_rk", *STATEMENT_ORDER)
    net_debit = when(col("side") == DEBIT, zero_if_null("amount")).otherwise(
        -zero_if_null("amount")
    )
    window = SkewAwareWindow(legs, "account_rk", STATEMENT_ORDER)
    lines = window.with_running_totals({"line_no": lit(1), "running_net": net_debit})
    return lines.select(
        "account_rk", "line_no", *STATEMENT_ORDER, col("running_net").cast(TOTAL)
    )


def double_entry_control(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, tolerance: Decimal
) -> DataFrame:
    """Compare daily debits and credits in roubles, and count the postings unbalanced by more than `tolerance`."""
    lookups = PostingLookups(postings, accounts)
    for side in ("debet", "credit"):
        enriched = lookups.with_rate(postings, side, rates)
        postings = enriched.withColumn(
            f"{side}_rub", zero_if_null(in_roubles(f"{side}_amount", f"{side}_rate"))
        )
    daily_totals = postings.groupBy("oper_date").agg(
        count("*").alias("posting_count"),
        total("debet_rub").alias("debet_rub"),
        total("credit_rub").alias("credit_rub"),
        count_if(F.abs(col("debet_rub") - col("credit_rub")) > tolerance).alias(
            "unbalanced_count"
        ),
    )
    imbalance = difference("debet_rub", "credit_rub").alias("difference_rub")
    return daily_totals.select(
        "oper_date",
        "posting_count",
        "debet_rub",
        "credit_rub",
        imbalance,
        "unbalanced_count",
    )


def ledger_correspondence(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Aggregate monthly flows by debit and credit ledger account. Unknown accounts get a null ledger account."""
    lookups = PostingLookups(postings, accounts)
    debits = lookups.with_rate(postings, "debet", rates, "ledger_account").select(
        "oper_date",
        "debet_ledger_account",
        "credit_account_rk",
        in_roubles("debet_amount", "debet_rate").alias("rub"),
    )
    return (
        lookups.with_account(debits, "credit", "ledger_account")
        .groupBy(
            month_start("oper_date").alias("month_start"),
            col("debet_ledger_account").alias("debet_ledger"),
            col("credit_ledger_account").alias("credit_ledger"),
        )
        .agg(count("*").alias("posting_count"), total("rub").alias("amount_rub"))
    )


def find_reversals(postings: DataFrame, within_days: int) -> DataFrame:
    """Return the distinct postings reversed within `within_days`, with the earliest reversal date.

    A reversal has the same two legs as the original posting, with debit and credit swapped. A single aggregation by leg
    pair and block of days builds two bitmaps of posting dates, one per direction. This avoids a self-join and also
    deduplicates the postings. Blocks overlap by `within_days`, so reversals across a block boundary are not missed.
    """
    if not 0 <= within_days <= MAX_REVERSAL_DAYS:
        raise ValueError(f"within_days must lie between 0 and {MAX_REVERSAL_DAYS}")
    block_days = DAY_BITMAP_SIZE - within_days
    directed_pairs = _find_bidirectional_pairs(
        postings, block_days, within_days
    ).selectExpr(
        "block_start",
        """stack(2, high_account_rk, low_account_rk, high_amount, low_amount, up_days, down_days,
                    low_account_rk, high_account_rk, low_amount, high_amount, down_days, up_days)
           as (credit_account_rk, debet_account_rk, credit_amount, debet_amount, own_days, mirror_days)""",
    )
    offset = col("offset")
    delay = coalesce(
        *(
            when(getbit("mirror_days", offset + lag) == 1, lag)
            for lag in range(within_days + 1)
        )
    )
    return (
        directed_pairs.withColumn(
            "offset", explode(sequence(lit(0), lit(block_days - 1)))
        )
        .filter((getbit("own_days", offset) == 1) & delay.isNotNull())
        .withColumn("oper_date", date_from_unix_date(col("block_start") + offset))
        .select(
            *DISTINCT_POSTINGS.key, date_add("oper_date", delay).alias("reversed_on")
        )
    )


def _find_bidirectional_pairs(
    postings: DataFrame, block_days: int, overlap_days: int
) -> DataFrame:
    """Return the leg pairs posted in both directions within a block, with day bitmaps relative to `block_start`."""
    is_forward = col("debet_account_rk") < col("credit_account_rk")
    day = unix_date("oper_date")
    leg_columns = (
        when(is_forward, col(f"{side}_{suffix}"))
        .otherwise(col(f"{other_side}_{suffix}"))
        .alias(f"{prefix}_{suffix}")
        for prefix, side, other_side in (
            ("low", "debet", "credit"),
            ("high", "credit", "debet"),
        )
        for suffix in ("account_rk", "amount")
    )
    blocks = explode(
        sequence(floor((day - overlap_days) / block_days), floor(day / block_days))
    )
    day_bit = F.expr("shiftleft(1L, unix_date(oper_date) - block_start)")
    return (
        postings.filter("debet_account_rk != credit_account_rk")
        .filter("debet_amount is not null and credit_amount is not null")
        .withColumn("block", blocks)
        .withColumn("block_start", (col("block") * block_days).cast("int"))
        .groupBy(*leg_columns, "block_start")
        .agg(
            bit_or(when(is_forward, day_bit)).alias("up_days"),
            bit_or(when(~is_forward, day_bit)).alias("down_days"),
        )
        .filter("up_days is not null and down_days is not null")
    )


def find_unmatched_accounts(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the accounts that have postings on dates with no valid account version."""
    unmatched = join_versions(
        compute_daily_sums(postings),
        account_versions(accounts),
        "account_rk",
        "on_date",
        "left_anti",
    )
    measures = {
        "leg_count": F.sum("leg_count"),
        "first_date": F.min("on_date"),
        "last_date": F.max("on_date"),
        "debet_amount": total("debet_amount"),
        "credit_amount": total("credit_amount"),
    }
    account_totals = unmatched.groupBy("account_rk").agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    registered = (
        accounts.select("account_rk")
        .distinct()
        .withColumn("reason", lit("out_of_force"))
    )
    reason = coalesce("reason", lit("unknown")).alias("reason")
    return account_totals.join(registered, "account_rk", "left").select(
        "account_rk", reason, *measures
    )


def dormant_accounts(
    postings: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Return the accounts that are valid on the last day of the period and have no postings within the period."""
    legs = posting_legs(postings.filter(col("oper_date") <= period.last))
    last_postings = legs.groupBy("account_rk").agg(
        F.max("oper_date").alias("last_posting_date")
    )
    return (
        get_versions_as_of(
            account_versions(accounts, "account_number"), "account_rk", period.last
        )
        .join(last_postings, "account_rk", "left")
        .filter(isnull("last_posting_date") | (col("last_posting_date") < period.first))
        .withColumn("idle_days", datediff(lit(period.last), "last_posting_date"))
    )
