select
    oper_date,
    received_at,
    unnest(['D', 'C']) as side,
    unnest([debet_account_rk, credit_account_rk]) as account_rk,
    unnest([credit_account_rk, debet_account_rk]) as counter_account_rk,
    unnest([debet_amount, credit_amount]) as amount
from ft_posting_f
