-- ft_balance_f after upserting the winning records in `applied`: each column's last delivered value counts.
with states as (
    select 0 as delivery_no, null as named, * from ft_balance_f
    union all by name
    select
        delivery_no,
        map_keys(cell) as named,
        cell['on_date']::date as on_date,
        cell['account_rk']::bigint as account_rk,
        cell['currency_rk']::bigint as currency_rk,
        cell['balance_out']::decimal(23, 8) as balance_out
    from applied
    where feed = 'ft_balance_f' and wins
)
select
    on_date,
    account_rk,
    last(currency_rk order by delivery_no) filter (named is null or 'currency_rk' in named) as currency_rk,
    last(balance_out order by delivery_no) filter (named is null or 'balance_out' in named) as balance_out
from states
group by on_date, account_rk
