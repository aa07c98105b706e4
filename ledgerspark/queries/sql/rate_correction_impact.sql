with corrected as {{load_exchange_rates}},
restated as (
    with md_exchange_rate_d as (select * from corrected)
    select * from {{account_turnover_mart}} join {{rated_account_days}} using (on_date, account_rk)
),
booked as (select * from {{account_turnover_mart}} join {{rated_account_days}} using (on_date, account_rk))
select
    on_date,
    account_rk,
    booked.rate as old_rate,
    restated.rate as new_rate,
    (restated.credit_amount_rub - booked.credit_amount_rub)::decimal(23, 8) as credit_change_rub,
    (restated.debet_amount_rub - booked.debet_amount_rub)::decimal(23, 8) as debet_change_rub
from booked join restated using (on_date, account_rk)
where restated.credit_amount_rub is distinct from booked.credit_amount_rub
    or restated.debet_amount_rub is distinct from booked.debet_amount_rub
