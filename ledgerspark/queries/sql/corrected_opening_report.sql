select
    account_rk,
    currency_name,
    department_rk,
    effective_date,
    ifnull(prev_out_sum, account_in_sum) as account_in_sum,
    account_out_sum
from {{named_balances}}
