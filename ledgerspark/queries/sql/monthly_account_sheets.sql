-- Every class of every account in each month of the quarter, with the account's four rouble measures.
with months as (
    select from_date, last_day(from_date) as to_date
    from (select unnest([date '2018-01-01', date '2018-02-01', date '2018-03-01']) as from_date)
),
chapters as (
    select from_date, ledger_account as chart_key, chapter
    from months join md_ledger_account_s on start_date <= to_date and (end_date is null or end_date >= to_date)
),
active as (
    select *, try_cast(regexp_extract(account_number[:5], '^[0-9]+$') as int) as chart_key
    from months join md_account_d on data_actual_date <= to_date and data_actual_end_date >= from_date
),
classes as (
    select distinct
        from_date,
        to_date,
        account_rk,
        chapter,
        account_number[:5] as ledger_account,
        char_type as characteristic,
        currency_code in ('810', '643') as is_rub
    from active left join chapters using (from_date, chart_key)
),
facts as (
    select * from {{seed_opening_balances}}
    union all by name select * from {{quarter_balances}}
    union all by name select * from {{account_turnover_mart}}
)
select
    classes.*,
    ifnull(sum(balance_out_rub) filter (on_date = from_date - 1), 0)::decimal(23, 8) as balance_in,
    ifnull(sum(debet_amount_rub) filter (on_date between from_date and to_date), 0)::decimal(23, 8) as turn_deb,
    ifnull(sum(credit_amount_rub) filter (on_date between from_date and to_date), 0)::decimal(23, 8) as turn_cre,
    ifnull(sum(balance_out_rub) filter (on_date = to_date), 0)::decimal(23, 8) as balance_out
from classes left join facts using (account_rk)
group by all
