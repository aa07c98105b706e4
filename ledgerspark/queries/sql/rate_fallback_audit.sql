select
    on_date,
    currency_rk,
    if(has_rate_version, 'null_rate', 'no_version') as reason,
    count(*) as account_count,
    sum(ifnull(debet_amount, 0)) as debet_amount,
    sum(ifnull(credit_amount, 0)) as credit_amount
from {{account_turnover_mart}} join {{rated_account_days}} using (on_date, account_rk)
where currency_code not in ('810', '643') and reduced_cource is null
group by on_date, currency_rk, has_rate_version
