-- Daily balances of the quarter, each computed from the day before. A run of days starts from the seed or from 0.
with recursive days as materialized (
    select
        on_date,
        account_rk,
        map {'А': 1, 'П': -1}[char_type] as sign,
        sign * (ifnull(debet_amount, 0) - ifnull(credit_amount, 0)) as moved,
        sign * (ifnull(debet_amount_rub, 0) - ifnull(credit_amount_rub, 0)) as moved_rub
    from {{account_calendar}} left join {{account_turnover_mart}} using (on_date, account_rk)
),
eves as (select on_date - 1 as on_date, account_rk from days except select on_date, account_rk from days),
carried as (
    select on_date, account_rk, balance_out, balance_out_rub, false as in_force
    from eves left join {{seed_opening_balances}} using (on_date, account_rk)
    union all
    select
        days.on_date,
        days.account_rk,
        (ifnull(balance_out, 0) + moved)::decimal(23, 8),
        (ifnull(balance_out_rub, 0) + moved_rub)::decimal(23, 8),
        true
    from carried join days on days.account_rk = carried.account_rk and days.on_date = carried.on_date + 1
)
select * exclude (in_force) from carried where in_force
