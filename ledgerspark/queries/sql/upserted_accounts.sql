-- md_account_d after upserting the winning records in `applied`: each column's last delivered value counts.
with states as (
    select 0 as delivery_no, null as named, * from md_account_d
    union all by name
    select
        delivery_no,
        map_keys(cell) as named,
        cell['data_actual_date']::date as data_actual_date,
        cell['data_actual_end_date']::date as data_actual_end_date,
        cell['account_rk']::bigint as account_rk,
        cell['account_number'] as account_number,
        cell['char_type'] as char_type,
        cell['currency_rk']::bigint as currency_rk,
        cell['currency_code'] as currency_code,
        cell['department_rk']::bigint as department_rk
    from applied
    where feed = 'md_account_d' and wins
)
select
    data_actual_date,
    last(data_actual_end_date order by delivery_no)
        filter (named is null or 'data_actual_end_date' in named) as data_actual_end_date,
    account_rk,
    last(account_number order by delivery_no) filter (named is null or 'account_number' in named) as account_number,
    last(char_type order by delivery_no) filter (named is null or 'char_type' in named) as char_type,
    last(currency_rk order by delivery_no) filter (named is null or 'currency_rk' in named) as currency_rk,
    last(currency_code order by delivery_no) filter (named is null or 'currency_code' in named) as currency_code,
    last(department_rk order by delivery_no) filter (named is null or 'department_rk' in named) as department_rk
from states
group by data_actual_date, account_rk
