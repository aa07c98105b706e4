select
    feed,
    delivery_no,
    count(line_id) as record_count,
    count(*) filter (wins) as kept_count,
    record_count - kept_count as duplicate_count
from {{accepted_lines}}
where feed <> 'f101'
group by feed, delivery_no
