with turnover as (
    select on_date, count(*) as turnover_rows, sum(debet_amount_rub) as debits, sum(credit_amount_rub) as credits
    from {{account_turnover_mart}}
    group by on_date
),
balances as (
    select on_date, count(*) as balance_rows, sum(balance_out_rub) as closings
    from {{quarter_balances}}
    group by on_date
)
select
    on_date,
    ifnull(turnover_rows, 0) as turnover_rows,
    ifnull(balance_rows, 0) as balance_rows,
    ifnull(debits, 0) as debet_amount_rub,
    ifnull(credits, 0) as credit_amount_rub,
    ifnull(closings, 0) as balance_out_rub
from (select unnest(generate_series(date '2018-01-01', date '2018-03-31', interval 1 day))::date as on_date)
left join turnover using (on_date)
left join balances using (on_date)
