select
    account_rk,
    effective_date,
    if(account_rk is null or effective_date is null or prev_out_sum is null, account_in_sum, prev_out_sum)
        as account_in_sum,
    account_out_sum
from {{balance_neighbours}}
