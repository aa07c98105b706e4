select
    date_trunc('month', oper_date)::date as month_start,
    debet_ledger,
    credit_ledger,
    count(*) as posting_count,
    sum(debet_rub) as amount_rub
from {{rated_postings}}
group by all
