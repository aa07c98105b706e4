"""Check that approximate queries stay within their error bounds, using exact results from DuckDB."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from ledgerspark.queries import postings
from ledgerspark.queries.sql import read_sql
from ledgerspark.tables import POSTINGS
from tests.support import run_sql, write_tables


@pytest.fixture(params=["sample", "awkward", "empty", "beyond doubles"])
def data_dir(request, data_root, awkward_dir, empty_dir, tmp_path):
    if request.param == "beyond doubles":
        amounts = [
            Decimal(10**15) - step * Decimal("0.00000007") for step in range(1, 6000)
        ] + [Decimal(-1)] * 1000
        days = ["2018-01-01"] * 5 + ["2018-02-01"] * len(amounts)
        return write_tables(
            tmp_path,
            {
                POSTINGS: [
                    (day, 1, 2, amount, amount) for day, amount in zip(days, amounts)
                ]
            },
        )
    return {
        "sample": str(data_root / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def test_approx_active_accounts_within_tolerance(spark, data_dir):
    statement = f"""
        select grain, date_trunc(grain, oper_date)::date, count(*) // 2, count(distinct account_rk)
        from (select *, unnest(['day', 'month']) as grain from ({read_sql("posting_legs")}))
        group by all
    """
    exact = sorted(run_sql(data_dir, statement)[1])
    estimated = sorted(postings.approx_active_accounts(spark, data_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=3
    )


def test_approx_counterparties_within_tolerance(spark, data_dir):
    statement = f"""
        select account_rk, count(*), count(distinct counter_account_rk)
        from ({read_sql("posting_legs")})
        where account_rk <> counter_account_rk
        group by all
    """
    exact = sorted(run_sql(data_dir, statement)[1])
    estimated = sorted(postings.approx_counterparties(spark, data_dir).collect())
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.1
    )


def test_approx_amount_quantiles_within_rank_tolerance(spark, data_dir):
    statement = f"""
        select date_trunc('month', oper_date)::date, debet_currency_rk, list(debet_amount order by debet_amount)
        from ({read_sql("rated_postings")})
        where debet_amount is not null
        group by all
    """
    groups = {row[:2]: row[2] for row in run_sql(data_dir, statement)[1]}
    estimated = postings.approx_amount_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.posting_count for row in estimated} == {
        key: len(amounts) for key, amounts in groups.items()
    }
    for row in estimated:
        amounts = groups[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert any(
                abs(rank - quantile * len(amounts)) <= 0.001 * len(amounts) + 1
                for rank in ranks
            )
