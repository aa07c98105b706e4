with closing_rates as (
    select distinct on (currency_rk) currency_rk, reduced_cource
    from md_exchange_rate_d
    where date '2018-01-31' between data_actual_date and data_actual_end_date
    order by data_actual_date desc
)
select
    account_rk,
    currency_rk,
    balance_out,
    balance_out_rub as booked_rub,
    reduced_cource,
    (balance_out * reduced_cource)::decimal(23, 8) as revalued_rub,
    (revalued_rub - booked_rub)::decimal(23, 8) as difference_rub
from {{quarter_balances}}
join {{account_calendar}} using (on_date, account_rk)
left join closing_rates using (currency_rk)
where on_date = date '2018-01-31' and balance_out is not null and currency_code not in ('810', '643')
