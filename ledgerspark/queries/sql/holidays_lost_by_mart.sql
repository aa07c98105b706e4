with deals as {{deal_cleanup}},
starts as (select deal_rk as deal, effective_from_date as day, count(*) as row_count from rd_loan_holiday group by all)
select
    deal as deal_rk,
    day as effective_from_date,
    row_count,
    case
        when deal is null or day is null then 'null_key'
        when not exists (from deals where deals.deal_rk = deal) then 'unknown_deal'
        when exists (
            from deals where deals.deal_rk = deal and day between deals.effective_from_date and deals.effective_to_date
        ) then 'inside_version'
        else 'outside_versions'
    end as reason
from starts
where not exists (from deals where deals.deal_rk = deal and deals.effective_from_date = day)
