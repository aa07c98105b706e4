with on_time as (select * from ft_posting_f where received_at is null or received_at < timestamp '2018-02-01'),
at_close as (
    with ft_posting_f as (select * from on_time)
    select * from {{account_balance_mart}}
)
select
    on_date,
    account_rk,
    at_close.balance_out as old_balance_out,
    today.balance_out as new_balance_out,
    at_close.balance_out_rub as old_balance_out_rub,
    today.balance_out_rub as new_balance_out_rub
from at_close join {{account_balance_mart}} today using (on_date, account_rk)
where old_balance_out is distinct from new_balance_out or old_balance_out_rub is distinct from new_balance_out_rub
