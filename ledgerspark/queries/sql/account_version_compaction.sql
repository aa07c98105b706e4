with edges as (
    select distinct account_rk, unnest([data_actual_date, data_actual_end_date + 1]) as day from md_account_d
),
stretches as (select *, lead(day) over (partition by account_rk order by day) - 1 as last_day from edges),
states as (
    select
        account_rk,
        day,
        last_day,
        arg_max(struct_pack(account_number, char_type, currency_rk, currency_code, department_rk), data_actual_date)
            as state
    from stretches join md_account_d using (account_rk)
    where day between data_actual_date and data_actual_end_date
    group by all
),
runs as (
    select *, last_day - (sum(last_day - day + 1) over (partition by account_rk, state order by day))::int as run
    from states
)
select min(day) as data_actual_date, max(last_day) as data_actual_end_date, account_rk, unnest(state)
from runs
group by account_rk, state, run
