-- rd_deal_info after upserting the winning records in `applied`: each column's last delivered value counts.
with states as (
    select 0 as delivery_no, null as named, * from {{deal_cleanup}}
    union all by name
    select
        delivery_no,
        map_keys(cell) as named,
        cell['deal_rk']::bigint as deal_rk,
        cell['deal_num'] as deal_num,
        cell['deal_name'] as deal_name,
        cell['deal_sum']::decimal(23, 8) as deal_sum,
        cell['client_rk']::bigint as client_rk,
        cell['agreement_rk']::bigint as agreement_rk,
        cell['deal_start_date']::date as deal_start_date,
        cell['department_rk']::bigint as department_rk,
        cell['product_rk']::bigint as product_rk,
        cell['deal_type_cd'] as deal_type_cd,
        cell['effective_from_date']::date as effective_from_date,
        cell['effective_to_date']::date as effective_to_date
    from applied
    where feed = 'rd_deal_info' and wins
)
select
    deal_rk,
    last(deal_num order by delivery_no) filter (named is null or 'deal_num' in named) as deal_num,
    last(deal_name order by delivery_no) filter (named is null or 'deal_name' in named) as deal_name,
    last(deal_sum order by delivery_no) filter (named is null or 'deal_sum' in named) as deal_sum,
    last(client_rk order by delivery_no) filter (named is null or 'client_rk' in named) as client_rk,
    last(agreement_rk order by delivery_no) filter (named is null or 'agreement_rk' in named) as agreement_rk,
    last(deal_start_date order by delivery_no) filter (named is null or 'deal_start_date' in named) as deal_start_date,
    last(department_rk order by delivery_no) filter (named is null or 'department_rk' in named) as department_rk,
    last(product_rk order by delivery_no) filter (named is null or 'product_rk' in named) as product_rk,
    last(deal_type_cd order by delivery_no) filter (named is null or 'deal_type_cd' in named) as deal_type_cd,
    effective_from_date,
    last(effective_to_date order by delivery_no)
        filter (named is null or 'effective_to_date' in named) as effective_to_date
from states
group by deal_rk, effective_from_date
