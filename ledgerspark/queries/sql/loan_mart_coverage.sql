select effective_from_date, count(*) as row_count, count(*) - count(product_name) as unnamed_product_count
from {{loan_holiday_mart}}
group by all
