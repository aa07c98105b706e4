-- DuckDB divides decimals as doubles, so the average is rounded in whole units of 1e-8.
with monthly as (
    select
        account_rk,
        date_trunc('month', on_date)::date as month_start,
        count(*) as day_count,
        sum((balance_out_rub * 100000000)::hugeint) as units,
        min(balance_out_rub) as lowest_rub,
        max(balance_out_rub) as highest_rub
    from {{quarter_balances}}
    where balance_out is not null
    group by all
)
select
    account_rk,
    month_start,
    day_count,
    ((sign(units) * ((2 * abs(units) + day_count) // (2 * day_count)))::decimal(23, 0) * 0.00000001)::decimal(23, 8)
        as average_rub,
    lowest_rub,
    highest_rub
from monthly
