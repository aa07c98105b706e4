with versions as (
    select
        client_rk,
        effective_from_date,
        (row_number() over by_start)::int as version_no,
        coalesce(lead(effective_from_date) over by_start - 1, max(effective_to_date), date '2999-12-31') as rebuilt
    from dm_client
    where client_rk is not null and effective_from_date is not null
    group by client_rk, effective_from_date
    window by_start as (partition by client_rk order by effective_from_date)
)
select
    client_rk,
    effective_from_date,
    version_no,
    rebuilt as effective_to_date,
    bool_or(dm_client.effective_to_date is distinct from rebuilt) as was_wrong
from versions join dm_client using (client_rk, effective_from_date)
group by client_rk, effective_from_date, version_no, rebuilt
