select distinct on (deal_rk, effective_from_date) *
from rd_deal_info
where deal_rk is not null and effective_from_date is not null
order by row_seq
