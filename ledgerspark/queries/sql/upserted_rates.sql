-- md_exchange_rate_d after upserting the winning records in `applied`: each column's last delivered value counts.
with states as (
    select 0 as delivery_no, null as named, * from md_exchange_rate_d
    union all by name
    select
        delivery_no,
        map_keys(cell) as named,
        cell['data_actual_date']::date as data_actual_date,
        cell['data_actual_end_date']::date as data_actual_end_date,
        cell['currency_rk']::bigint as currency_rk,
        cell['reduced_cource']::decimal(14, 8) as reduced_cource,
        cell['code_iso_num'] as code_iso_num
    from applied
    where feed = 'md_exchange_rate_d' and wins
)
select
    data_actual_date,
    last(data_actual_end_date order by delivery_no)
        filter (named is null or 'data_actual_end_date' in named) as data_actual_end_date,
    currency_rk,
    last(reduced_cource order by delivery_no) filter (named is null or 'reduced_cource' in named) as reduced_cource,
    last(code_iso_num order by delivery_no) filter (named is null or 'code_iso_num' in named) as code_iso_num
from states
group by data_actual_date, currency_rk
