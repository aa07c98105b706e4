select distinct on (client_rk, effective_from_date) *
from dm_client
order by effective_to_date desc, client_name desc, segment_cd desc, postal_address desc
