with stored(feed, stored_rows) as (
    select 'ft_balance_f', count(*) from ft_balance_f
    union all select 'ft_posting_f', count(*) from ft_posting_f
    union all select 'md_account_d', count(*) from md_account_d
    union all select 'md_currency_d', count(*) from md_currency_d
    union all select 'md_exchange_rate_d', count(*) from md_exchange_rate_d
    union all select 'md_ledger_account_s', count(*) from md_ledger_account_s
)
select
    feed,
    count(*) filter (status = 'SUCCESS') as files_loaded,
    ifnull(sum(rows_loaded), 0)::bigint as rows_loaded,
    ifnull(arg_max(table_rows, delivery_no), stored_rows) as table_rows
from stored left join {{load_detail_layer}} using (feed)
group by feed, stored_rows
