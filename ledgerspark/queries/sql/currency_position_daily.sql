select
    on_date,
    currency_rk,
    count(*) as account_count,
    sum(if(char_type = 'А', balance_out, 0)) as assets,
    sum(if(char_type = 'П', balance_out, 0)) as liabilities,
    assets - liabilities as net_position
from {{quarter_balances}} join {{account_calendar}} using (on_date, account_rk)
where balance_out is not null
group by on_date, currency_rk
