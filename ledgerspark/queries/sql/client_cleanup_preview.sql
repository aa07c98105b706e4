with kept as {{client_cleanup}},
removed as (from dm_client except all from kept)
select removed.*, count(*) as removed_count, any_value(removed is distinct from kept) as differs_from_kept
from removed
join kept
    on kept.client_rk is not distinct from removed.client_rk
    and kept.effective_from_date is not distinct from removed.effective_from_date
group by all
