with dated(table_name, entity_id, starts, ends) as (
    select 'md_account_d', account_rk, data_actual_date, data_actual_end_date from md_account_d
    union all select 'md_currency_d', currency_rk, data_actual_date, data_actual_end_date from md_currency_d
    union all select 'md_exchange_rate_d', currency_rk, data_actual_date, data_actual_end_date from md_exchange_rate_d
    union all
    select 'md_ledger_account_s', ledger_account, start_date, ifnull(end_date, date '9999-12-31')
    from md_ledger_account_s
),
versions as (from dated where starts <= ends),
reached as (
    select later.*, max(earlier.ends) as reach
    from versions later join versions earlier using (table_name, entity_id)
    where earlier.starts < later.starts
    group by all
)
select table_name, entity_id, starts as version_start, 'gap' as kind, reach + 1 as first_date, starts - 1 as last_date
from reached
where starts > reach + 1
union all
select table_name, entity_id, starts, 'overlap', starts, least(ends, reach) from reached where starts <= reach
