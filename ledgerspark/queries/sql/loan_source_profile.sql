with sources(table_name, effective_from_date, effective_to_date) as (
    select 'rd_deal_info', effective_from_date, effective_to_date from rd_deal_info
    union all select 'rd_loan_holiday', effective_from_date, effective_to_date from rd_loan_holiday
    union all select 'rd_product', effective_from_date, effective_to_date from rd_product
),
dates as (
    select
        table_name,
        unnest(['effective_from_date', 'effective_to_date']) as date_column,
        unnest([effective_from_date, effective_to_date]) as date_value
    from sources
)
select table_name, date_column, date_value, count(*) as row_count, table_rows
from dates join (select table_name, count(*) as table_rows from sources group by all) using (table_name)
group by all
