select
    on_date,
    account_rk,
    sum(if(side = 'C', amount, 0))::decimal(23, 8) as credit_amount,
    (credit_amount * rate)::decimal(23, 8) as credit_amount_rub,
    sum(if(side = 'D', amount, 0))::decimal(23, 8) as debet_amount,
    (debet_amount * rate)::decimal(23, 8) as debet_amount_rub
from (select *, oper_date as on_date from {{posting_legs}})
join {{rated_account_days}} using (on_date, account_rk)
group by on_date, account_rk, rate
