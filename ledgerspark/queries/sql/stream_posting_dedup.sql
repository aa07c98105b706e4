select * exclude (received_at), count(*) as copy_count, min(received_at) as first_received_at
from ft_posting_f
group by all
