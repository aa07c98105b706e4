with reports as (
    select account_rk, effective_date, max(account_out_sum) as closing
    from rd_account_balance
    where account_rk is not null and effective_date is not null
    group by all
),
calendar as (
    select account_rk, unnest(generate_series(min(effective_date), max(effective_date), interval 1 day))::date as day
    from reports
    group by account_rk
)
select
    calendar.account_rk,
    day as effective_date,
    known.closing as account_out_sum,
    known.effective_date as source_date,
    exists (from reports where reports.account_rk = calendar.account_rk and reports.effective_date = day) as reported
from calendar
asof left join (from reports where closing is not null) known
    on known.account_rk = calendar.account_rk and day >= known.effective_date
