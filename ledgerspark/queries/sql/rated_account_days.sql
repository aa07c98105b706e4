-- The account version and the rate in force for every account and day that has a posting or a snapshot.
with account_days as (
    select oper_date as on_date, debet_account_rk as account_rk from ft_posting_f
    union select oper_date, credit_account_rk from ft_posting_f
    union select on_date, account_rk from ft_balance_f
)
select
    d.on_date,
    d.account_rk,
    left(a.account_number, 5) as ledger_account,
    a.currency_rk,
    a.currency_code,
    r.currency_rk is not null as has_rate_version,
    r.reduced_cource,
    coalesce(r.reduced_cource, 1)::decimal(14, 8) as rate
from account_days d
left join md_account_d a
    on a.account_rk = d.account_rk and d.on_date between a.data_actual_date and a.data_actual_end_date
left join md_exchange_rate_d r
    on r.currency_rk = a.currency_rk and d.on_date between r.data_actual_date and r.data_actual_end_date
qualify row_number() over (
    partition by d.on_date, d.account_rk order by a.data_actual_date desc, r.data_actual_date desc
) = 1
