select *, lag(account_out_sum) over chain as prev_out_sum, lead(account_in_sum) over chain as next_in_sum
from rd_account_balance
window chain as (partition by account_rk order by effective_date, account_out_sum, account_in_sum)
