select
    account_rk,
    currency_name,
    department_rk,
    effective_date,
    account_in_sum,
    ifnull(next_in_sum, account_out_sum) as account_out_sum
from {{named_balances}}
