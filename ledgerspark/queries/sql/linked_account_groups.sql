with recursive regular as (
    select debet_account_rk as payer, credit_account_rk as payee
    from ft_posting_f
    group by all
    having count(distinct oper_date) >= 3
),
links as materialized (select payer, payee from regular intersect select payee, payer from regular),
reachable(account_rk, origin) as (
    select distinct account_rk, account_rk from {{posting_legs}}
    union
    select payee, origin from reachable join links on payer = account_rk where origin < payee
)
select account_rk, min(origin) as group_rk, count(*) over (partition by min(origin)) as group_size
from reachable
group by account_rk
