with files as (
    select *, delivery_no = min(delivery_no) over () as is_old, delivery_no = max(delivery_no) over () as is_new
    from {{accepted_lines}}
    where feed = 'f101'
),
lines as (
    select distinct on (delivery_no, from_date, chapter, ledger_account, characteristic)
        cell['from_date']::date as from_date,
        cell['chapter'] as chapter,
        cell['ledger_account'] as ledger_account,
        cell['characteristic'] as characteristic,
        is_old,
        is_new,
        cell
    from files
    where line_id is not null and is_old <> is_new
    order by line_id desc
)
select
    from_date,
    chapter,
    ledger_account,
    characteristic,
    measure,
    case when bool_and(is_new) then 'added' when bool_and(is_old) then 'removed' else 'edited' end as change_kind,
    (max(value) filter (is_old))::decimal(23, 8) as old_value,
    (max(value) filter (is_new))::decimal(23, 8) as new_value
from (select *, unnest(map_keys(cell)) as measure, unnest(map_values(cell)) as value from lines)
where regexp_matches(measure, '^(balance|turn)_')
group by from_date, chapter, ledger_account, characteristic, measure
having old_value is distinct from new_value
