select on_date, account_rk, balance_out, (balance_out * rate)::decimal(23, 8) as balance_out_rub
from ft_balance_f join {{rated_account_days}} using (on_date, account_rk)
where on_date = date '2017-12-31'
