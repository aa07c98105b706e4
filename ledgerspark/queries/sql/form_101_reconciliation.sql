with balances as materialized (from {{quarter_balances}} union by name from {{seed_opening_balances}}),
turnover as materialized {{account_turnover_mart}},
events as (
    select
        account_rk,
        on_date,
        coalesce(debet_amount_rub, 0) - coalesce(credit_amount_rub, 0) as net_debit,
        (
            select arg_max(char_type, data_actual_date)
            from md_account_d versions
            where versions.account_rk = turnover.account_rk
                and on_date between data_actual_date and data_actual_end_date
        ) as char_type,
        0 as dropped
    from turnover
    union all
    select today.account_rk, today.on_date + 1, 0, null, coalesce(today.balance_out_rub, 0)
    from balances today
    left join balances tomorrow on tomorrow.account_rk = today.account_rk and tomorrow.on_date = today.on_date + 1
    where tomorrow.balance_out_rub is null
),
classes as (
    select
        from_date, chapter, ledger_account, characteristic, sheets.account_rk, is_rub, balance_in, balance_out,
        sum(if(characteristic = 'А', net_debit, -net_debit)) as moved,
        sum(dropped) as dropped,
        sum(if(characteristic = 'А', net_debit, -net_debit)) filter (coalesce(char_type, '') not in ('А', 'П')) as lost,
        sum(if(characteristic = 'А', net_debit, -net_debit))
            filter (char_type = if(characteristic = 'А', 'П', 'А')) as flipped
    from {{monthly_account_sheets}} sheets
    left join events on events.account_rk = sheets.account_rk and on_date between from_date and to_date
    where characteristic in ('А', 'П')
    group by all
)
select
    from_date,
    chapter,
    ledger_account,
    characteristic,
    sum(balance_in)::decimal(23, 8) as balance_in_total,
    coalesce(sum(moved), 0)::decimal(38, 8) as net_turnover,
    coalesce(sum(dropped), 0)::decimal(38, 8) as dropped_rub,
    coalesce(sum(lost), 0)::decimal(38, 8) as lost_turnover,
    coalesce(sum(flipped), 0)::decimal(38, 8) as flipped_turnover,
    sum(balance_out)::decimal(23, 8) as balance_out_total
from classes
group by all
