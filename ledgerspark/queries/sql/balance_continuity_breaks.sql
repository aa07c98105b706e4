select account_rk, effective_date, account_in_sum, prev_out_sum
from {{balance_neighbours}}
where ifnull(account_in_sum <> prev_out_sum, prev_out_sum is not null)
