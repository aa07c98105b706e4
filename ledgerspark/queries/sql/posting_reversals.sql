with postings as (select distinct * exclude (received_at) from ft_posting_f where debet_account_rk <> credit_account_rk)
select original.*, min(mirror.oper_date) as reversed_on
from postings original
join postings mirror
    on mirror.debet_account_rk = original.credit_account_rk
    and mirror.credit_account_rk = original.debet_account_rk
    and mirror.debet_amount = original.credit_amount
    and mirror.credit_amount = original.debet_amount
    and mirror.oper_date - original.oper_date between 0 and 3
group by all
