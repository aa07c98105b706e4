select
    oper_date,
    legs.account_rk,
    side,
    amount,
    account_number,
    accounts.currency_rk,
    reduced_cource,
    (amount * ifnull(reduced_cource, 1)::decimal(14, 8))::decimal(23, 8) as amount_rub
from {{posting_legs}} legs
left join md_account_d accounts
    on accounts.account_rk = legs.account_rk
    and oper_date between accounts.data_actual_date and accounts.data_actual_end_date
left join md_exchange_rate_d rates
    on rates.currency_rk = accounts.currency_rk
    and oper_date between rates.data_actual_date and rates.data_actual_end_date
