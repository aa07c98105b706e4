select
    date_trunc('hour', received_at) as hour_start,
    count(*) as posting_count,
    count(*) filter (received_at::date > oper_date) as late_count,
    max(received_at::date - oper_date)::int as max_delay_days
from ft_posting_f
where received_at is not null
group by all
