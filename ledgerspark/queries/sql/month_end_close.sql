with applied as materialized (select * from {{accepted_lines}} where in_layer),
snapshots as materialized {{upserted_snapshots}},
postings as materialized {{reloaded_postings}},
accounts as materialized {{upserted_accounts}},
rates as materialized {{upserted_rates}},
chart as materialized {{upserted_chart}}
select * from (
    with ft_balance_f as (from snapshots),
    ft_posting_f as (select *, null as received_at from postings),
    md_account_d as (from accounts),
    md_exchange_rate_d as (from rates),
    md_ledger_account_s as (from chart)
    select * from {{form_101}}
)
