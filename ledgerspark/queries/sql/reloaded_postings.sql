-- ft_posting_f after reloading: the winning records of the last file in `applied` that has any.
with latest as (
    select
        cell['oper_date']::date as oper_date,
        cell['credit_account_rk']::bigint as credit_account_rk,
        cell['debet_account_rk']::bigint as debet_account_rk,
        cell['credit_amount']::decimal(23, 8) as credit_amount,
        cell['debet_amount']::decimal(23, 8) as debet_amount
    from applied
    where feed = 'ft_posting_f' and wins
    qualify delivery_no = max(delivery_no) over ()
)
select * from latest
union all
select oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
from ft_posting_f
where not exists (from latest)
