with applied as materialized (select * from {{accepted_lines}} where in_layer),
deals as {{upserted_deals}},
products as {{reloaded_products}}
select * from (
    with rd_deal_info as (select *, 0 as row_seq from deals), rd_product as (from products)
    select * from {{loan_holiday_mart}}
)
