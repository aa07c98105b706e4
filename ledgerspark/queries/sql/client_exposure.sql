select
    client_rk,
    exists (
        from dm_client
        where dm_client.client_rk = deals.client_rk
            and date '2018-01-31' between effective_from_date and effective_to_date
    ) as client_known,
    count(*) as deal_count,
    sum(amount) as deal_sum,
    sum(if(on_holiday, amount, 0)) as holiday_sum
from {{deal_calendar}} deals
where on_date = date '2018-01-31'
group by client_rk
