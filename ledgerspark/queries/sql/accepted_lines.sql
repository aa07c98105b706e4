-- The records of files without a bad record. `wins` marks a file's last record of each key, and `in_layer` the files
-- that a layer load reaches because no earlier feed of their delivery is missing or bad. A file without records
-- appears as one row with a null line_id.
with lines as materialized {{feed_lines}},
load_order(feed, layer, step, first_key, second_key) as (
    values
    ('ft_balance_f', 'ledger', 1, 'on_date', 'account_rk'),
    ('ft_posting_f', 'ledger', 2, null, null),
    ('md_account_d', 'ledger', 3, 'data_actual_date', 'account_rk'),
    ('md_currency_d', 'ledger', 4, 'data_actual_date', 'currency_rk'),
    ('md_exchange_rate_d', 'ledger', 5, 'data_actual_date', 'currency_rk'),
    ('md_ledger_account_s', 'ledger', 6, 'start_date', 'ledger_account'),
    ('rd_deal_info', 'loans', 1, 'effective_from_date', 'deal_rk'),
    ('rd_product', 'loans', 2, 'effective_from_date', 'product_rk'),
    ('f101', 'report', 1, null, null)
),
good_files as (
    select feed, delivery_no from feed_records
    except
    select feed, delivery_no from lines where reason is not null
    except
    select feed, delivery_no
    from feed_records join {{feed_columns}} using (feed)
    where feed = 'f101' and not list_contains(string_split(replace(lower(header_line), '"', ''), ';'), name)
),
files as (
    select *, count(*) over (partition by layer, delivery_no order by step) = step as in_layer
    from good_files join load_order using (feed)
)
select
    feed,
    delivery_no,
    in_layer,
    line_id,
    cell,
    line_id = max(line_id) over (
        partition by feed, delivery_no, coalesce(cell[first_key] || ' ' || cell[second_key], cell::varchar)
    ) as wins
from files left join lines using (feed, delivery_no)
