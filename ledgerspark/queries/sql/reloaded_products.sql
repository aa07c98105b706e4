-- rd_product after reloading: the winning records of the last file in `applied` that has any.
with latest as (
    select
        cell['product_rk']::bigint as product_rk,
        cell['product_name'] as product_name,
        cell['effective_from_date']::date as effective_from_date,
        cell['effective_to_date']::date as effective_to_date
    from applied
    where feed = 'rd_product' and wins
    qualify delivery_no = max(delivery_no) over ()
)
select * from latest
union all
select product_rk, product_name, effective_from_date, effective_to_date
from rd_product
where not exists (from latest)
