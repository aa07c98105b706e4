select
    account_rk,
    if(account_rk in (select account_rk from md_account_d), 'out_of_force', 'unknown') as reason,
    count(*) as leg_count,
    min(oper_date) as first_date,
    max(oper_date) as last_date,
    ifnull(sum(amount) filter (side = 'D'), 0) as debet_amount,
    ifnull(sum(amount) filter (side = 'C'), 0) as credit_amount
from {{posting_legs}} legs
where not exists (
    from md_account_d known
    where known.account_rk = legs.account_rk and oper_date between data_actual_date and data_actual_end_date
)
group by account_rk
