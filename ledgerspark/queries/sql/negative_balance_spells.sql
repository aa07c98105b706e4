select
    account_rk,
    min(on_date) as first_date,
    max(on_date) as last_date,
    count(*) as day_count,
    min(balance_out) as lowest_balance
from (
    select *, on_date - (row_number() over (partition by account_rk order by on_date))::int as spell
    from {{quarter_balances}}
    where balance_out < 0
)
group by account_rk, spell
