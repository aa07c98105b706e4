with needed as (select distinct effective_from_date from rd_deal_info)
select 'rd_loan_holiday' as source_table, *
from needed
where effective_from_date <> all (select effective_from_date from rd_loan_holiday)
union all
select 'rd_product', * from needed where effective_from_date <> all (select effective_from_date from rd_product)
