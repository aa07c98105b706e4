-- The outcome of every step of both layer loads, with the size of its table afterwards.
with applied as materialized (select * from {{accepted_lines}} where in_layer),
steps(feed, layer, step, reloads) as (
    values
    ('ft_balance_f', 'ledger', 1, false),
    ('ft_posting_f', 'ledger', 2, true),
    ('md_account_d', 'ledger', 3, false),
    ('md_currency_d', 'ledger', 4, false),
    ('md_exchange_rate_d', 'ledger', 5, false),
    ('md_ledger_account_s', 'ledger', 6, false),
    ('rd_deal_info', 'loans', 1, false),
    ('rd_product', 'loans', 2, true)
),
stored(feed, day, id) as (
    select 'ft_balance_f', on_date, account_rk from ft_balance_f
    union all select 'ft_posting_f', oper_date, null from ft_posting_f
    union all select 'md_account_d', data_actual_date, account_rk from md_account_d
    union all select 'md_currency_d', data_actual_date, currency_rk from md_currency_d
    union all select 'md_exchange_rate_d', data_actual_date, currency_rk from md_exchange_rate_d
    union all select 'md_ledger_account_s', start_date, ledger_account from md_ledger_account_s
    union all select 'rd_deal_info', effective_from_date, deal_rk from {{deal_cleanup}}
    union all select 'rd_product', effective_from_date, product_rk from rd_product
),
keys_since as (
    select feed, min(delivery_no) as since
    from (
        select feed, day, id, 0 as delivery_no from stored
        union all
        select
            feed,
            coalesce(cell['on_date'], cell['data_actual_date'], cell['start_date'], cell['effective_from_date'])::date,
            coalesce(cell['account_rk'], cell['deal_rk'], cell['ledger_account'], cell['currency_rk'])::bigint,
            delivery_no
        from applied
        where wins
    )
    group by feed, day, id
),
files as (select feed, delivery_no, count(*) filter (wins) as kept from applied group by all),
outcomes as (
    select *, count(kept) over (partition by layer, delivery_no) as successes
    from steps
    join (select distinct delivery_no from feed_records) on true
    left join files using (feed, delivery_no)
)
select
    layer,
    delivery_no,
    feed,
    case when kept is not null then 'SUCCESS' when step = successes + 1 then 'ERROR' else 'SKIPPED' end as status,
    coalesce(kept, 0) as rows_loaded,
    if(
        reloads,
        coalesce(
            last(nullif(kept, 0) ignore nulls) over (partition by feed order by delivery_no),
            (select count(*) from stored s where s.feed = o.feed)
        ),
        (select count(*) from keys_since k where k.feed = o.feed and k.since <= o.delivery_no)
    ) as table_rows
from outcomes o
