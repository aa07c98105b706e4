with chart as (
    select distinct on (ledger_account) ledger_account as chart_key, characteristic
    from md_ledger_account_s
    where date '2018-01-31' between start_date and ifnull(end_date, date '9999-12-31')
    order by start_date desc
)
select
    account_rk,
    account_number[:5] as ledger_account,
    char_type,
    characteristic,
    case
        when char_type not in ('А', 'П') then 'unknown_type'
        when chart_key is null then 'not_in_chart'
        when char_type || characteristic in ('АП', 'ПА') then 'opposite_type'
    end as reason
from {{account_calendar}}
left join chart on chart_key = try_cast(regexp_extract(account_number[:5], '^[0-9]+$') as int)
where on_date = date '2018-01-31' and reason is not null
