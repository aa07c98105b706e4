select
    on_date,
    product_rk,
    count(*) as deal_count,
    sum(amount) as deal_sum,
    count(*) filter (on_holiday) as holiday_count,
    sum(if(on_holiday, amount, 0)) as holiday_sum
from {{deal_calendar}}
group by all
