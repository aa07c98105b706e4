with monthly as (
    select
        date_trunc('month', on_date)::date as month_start,
        ledger_account,
        account_rk,
        sum(ifnull(debet_amount_rub, 0) + ifnull(credit_amount_rub, 0)) as turnover_rub
    from {{account_turnover_mart}} join {{rated_account_days}} using (on_date, account_rk)
    where ledger_account is not null
    group by all
)
select
    month_start,
    ledger_account,
    (row_number() over (partition by month_start, ledger_account order by turnover_rub desc, account_rk))::int as place,
    account_rk,
    turnover_rub,
    sum(turnover_rub) over (partition by month_start, ledger_account) as ledger_turnover_rub
from monthly
qualify place <= 10
