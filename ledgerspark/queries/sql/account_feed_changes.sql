with cells as (
    select 0 as delivery_no, data_actual_date, account_rk, name, value
    from (
        select data_actual_date, account_rk, columns(* exclude (data_actual_date, account_rk))::varchar
        from md_account_d
    ) unpivot include nulls (value for name in (columns(* exclude (data_actual_date, account_rk))))
    union all
    select
        delivery_no,
        cell['data_actual_date']::date,
        cell['account_rk']::bigint,
        unnest(map_keys(cell)),
        unnest(map_values(cell))
    from {{accepted_lines}}
    where feed = 'md_account_d' and wins
),
compared as (
    select
        *,
        list_position(
            ['data_actual_end_date', 'account_number', 'char_type', 'currency_rk', 'currency_code', 'department_rk'],
            name
        ) as place,
        value is distinct from lag(value) over (partition by data_actual_date, account_rk, name order by delivery_no)
            as changed,
        delivery_no = min(delivery_no) over (partition by data_actual_date, account_rk) as is_new
    from cells
)
select
    delivery_no,
    data_actual_date,
    account_rk,
    if(is_new, 'insert', 'update') as change_kind,
    if(is_new, null, string_agg(name, ',' order by place)) as changed_columns
from compared
where delivery_no > 0 and place is not null and (is_new or changed)
group by delivery_no, data_actual_date, account_rk, is_new
