with keys(table_name, key_rk, key_date) as (
    select 'dm_client', client_rk, effective_from_date from dm_client
    union all select 'rd_deal_info', deal_rk, effective_from_date from rd_deal_info
    union all select 'rd_loan_holiday', deal_rk, effective_from_date from rd_loan_holiday
    union all select 'rd_product', product_rk, effective_from_date from rd_product
    union all select 'rd_account_balance', account_rk, effective_date from rd_account_balance
)
select table_name, key_rk, key_date, count(*) as row_count, key_rk is null or key_date is null as has_null
from keys
group by table_name, key_rk, key_date
having row_count > 1 or has_null
