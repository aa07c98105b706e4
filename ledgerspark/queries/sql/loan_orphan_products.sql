select product_rk, count(distinct deal_rk) as deal_count
from rd_deal_info
where product_rk <> all (select product_rk from rd_product)
group by product_rk
