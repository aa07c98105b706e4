with own_rates as (
    select distinct on (currency_rk) currency_rk, reduced_cource
    from md_exchange_rate_d
    where date '2017-12-31' between data_actual_date and data_actual_end_date
    order by data_actual_date desc
),
without_version as (select on_date, account_rk from {{rated_account_days}} where currency_rk is null)
select
    on_date,
    account_rk,
    currency_rk,
    seed.balance_out,
    reduced_cource,
    ((seed.balance_out * reduced_cource)::decimal(23, 8) - balance_out_rub)::decimal(23, 8) as understated_rub
from {{seed_opening_balances}} seed
join without_version using (on_date, account_rk)
join ft_balance_f using (on_date, account_rk)
join own_rates using (currency_rk)
where understated_rub <> 0
