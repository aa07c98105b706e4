with balances as materialized {{quarter_balances}}
select
    today.account_rk,
    today.on_date as last_date,
    if(tomorrow.on_date is null, 'out_of_force', 'unknown_type') as reason,
    today.balance_out,
    today.balance_out_rub
from balances today
left join balances tomorrow on tomorrow.account_rk = today.account_rk and tomorrow.on_date = today.on_date + 1
where tomorrow.balance_out is null
    and today.on_date < date '2018-03-31'
    and (today.balance_out <> 0 or today.balance_out_rub <> 0)
