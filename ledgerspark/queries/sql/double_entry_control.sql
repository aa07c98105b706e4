select
    oper_date,
    count(*) as posting_count,
    sum(p.debet_rub) as debet_rub,
    sum(p.credit_rub) as credit_rub,
    sum(p.debet_rub - p.credit_rub) as difference_rub,
    count(*) filter (abs(p.debet_rub - p.credit_rub) > 1) as unbalanced_count
from {{rated_postings}} p
group by oper_date
