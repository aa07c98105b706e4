-- Walks back from the last day, and gives each day's inflow as much of the balance as later inflows have left.
with closing as (
    select account_rk, balance_out, char_type
    from {{quarter_balances}} join {{account_calendar}} using (on_date, account_rk)
    where on_date = date '2018-03-31' and balance_out > 0
),
inflows as (
    select
        account_rk,
        balance_out,
        date '2018-03-31' - on_date as age,
        greatest(if(char_type = 'А', debet_amount, credit_amount), 0) as inflow
    from closing left join (from {{account_turnover_mart}} where on_date <= date '2018-03-31') using (account_rk)
),
layers as (
    select
        *,
        greatest(least(inflow, balance_out + inflow - sum(inflow) over (partition by account_rk order by age)), 0)
            as part
    from inflows
)
select
    account_rk,
    balance_out,
    sum(if(age < 7, part, 0))::decimal(23, 8) as days_0_6,
    sum(if(age between 7 and 29, part, 0))::decimal(23, 8) as days_7_29,
    sum(if(age between 30 and 59, part, 0))::decimal(23, 8) as days_30_59,
    (balance_out - days_0_6 - days_7_29 - days_30_59)::decimal(23, 8) as older
from layers
group by account_rk, balance_out
