select account_rk, effective_date, count(*) as row_count
from {{balance_turnover_mart}}
group by all
having row_count >= 2
