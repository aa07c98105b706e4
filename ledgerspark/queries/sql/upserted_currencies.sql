-- md_currency_d after upserting the winning records in `applied`: each column's last delivered value counts.
with states as (
    select 0 as delivery_no, null as named, * from md_currency_d
    union all by name
    select
        delivery_no,
        map_keys(cell) as named,
        cell['currency_rk']::bigint as currency_rk,
        cell['data_actual_date']::date as data_actual_date,
        cell['data_actual_end_date']::date as data_actual_end_date,
        cell['currency_code'] as currency_code,
        cell['code_iso_char'] as code_iso_char,
        cell['currency_name'] as currency_name
    from applied
    where feed = 'md_currency_d' and wins
)
select
    currency_rk,
    data_actual_date,
    last(data_actual_end_date order by delivery_no)
        filter (named is null or 'data_actual_end_date' in named) as data_actual_end_date,
    last(currency_code order by delivery_no) filter (named is null or 'currency_code' in named) as currency_code,
    last(code_iso_char order by delivery_no) filter (named is null or 'code_iso_char' in named) as code_iso_char,
    last(currency_name order by delivery_no) filter (named is null or 'currency_name' in named) as currency_name
from states
group by currency_rk, data_actual_date
