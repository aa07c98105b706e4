-- Daily balances with their neighbours, once per covering version of their department and currency.
select balances.*, department_rk, ifnull(currency_name, '-1') as currency_name
from {{balance_neighbours}} balances
join (from md_account_d where department_rk is not null) accounts
    on accounts.account_rk = balances.account_rk
    and effective_date between accounts.data_actual_date and accounts.data_actual_end_date
left join md_currency_d currencies
    on currencies.currency_code = accounts.currency_code
    and effective_date between currencies.data_actual_date and currencies.data_actual_end_date
