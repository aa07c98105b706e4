with recursive transfers as materialized (
    select distinct debet_account_rk, credit_account_rk, oper_date from ft_posting_f where debet_amount > 0
),
trails(account_rk, day) as (
    select credit_account_rk, oper_date
    from transfers
    where debet_account_rk not in (select account_rk from md_account_d)
    union
    select credit_account_rk, min(oper_date)
    from trails join transfers on debet_account_rk = account_rk and oper_date >= day
    group by credit_account_rk
)
select account_rk, min(day) as reached_on
from trails
where account_rk in (select account_rk from md_account_d)
group by account_rk
