"""Graph analytics on postings, with edges directed from the debit account to the credit account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count_if, explode, least, lit

from ledgerspark.operators.graph import (
    connected_components,
    find_earliest_arrivals,
    page_rank,
)
from ledgerspark.plans.turnover import posting_legs


def build_payment_edges(postings: DataFrame) -> DataFrame:
    """Return one directed edge per posting, with the posting date."""
    return postings.selectExpr(
        "debet_account_rk as source", "credit_account_rk as target", "oper_date as day"
    )


def find_linked_groups(postings: DataFrame, min_days: int) -> DataFrame:
    """Find connected components, linking accounts that pay each other on at least `min_days` days in each direction."""
    payment_days = (
        build_payment_edges(postings)
        .filter("source != target")
        .selectExpr(
            "least(source, target) as low",
            "greatest(source, target) as high",
            "source < target as up",
            "day",
        )
        .distinct()
    )
    min_direction_days = least(count_if(col("up")), count_if(~col("up"))).alias("days")
    edges = (
        payment_days.groupBy("low", "high")
        .agg(min_direction_days)
        .filter(col("days") >= min_days)
    )
    components = connected_components(
        edges.selectExpr("low as source", "high as target")
    )
    accounts = posting_legs(postings).select("account_rk").distinct()
    return accounts.join(
        components.withColumnRenamed("node", "account_rk"), "account_rk", "left"
    ).select(
        "account_rk",
        coalesce("component", "account_rk").alias("group_rk"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def compute_account_pagerank(
    postings: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank of each account, using one edge per posting."""
    return page_rank(
        build_payment_edges(postings), iterations, damping
    ).withColumnRenamed("node", "account_rk")


def trace_funds(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the earliest date on which funds from an unregistered account could have reached each registered one."""
    transfers = build_payment_edges(postings.filter(col("debet_amount") > 0))
    transfer_accounts = transfers.select(
        explode(array("source", "target")).alias("account_rk")
    ).distinct()
    unregistered = transfer_accounts.join(accounts, "account_rk", "left_anti")
    return find_earliest_arrivals(transfers, unregistered).toDF(
        "account_rk", "reached_on"
    )
