select
    effective_date,
    department_rk,
    currency_name,
    count(distinct account_rk) as account_count,
    count(*) as row_count,
    ifnull(sum(account_in_sum), 0) as opening_sum,
    ifnull(sum(account_out_sum), 0) as closing_sum
from {{balance_turnover_mart}}
group by all
