with legs as {{posting_legs}},
earlier as (
    select account_rk, max(oper_date) as last_posting_date from legs where oper_date < '2018-03-01' group by all
)
select account_rk, account_number, last_posting_date, (on_date - last_posting_date)::int as idle_days
from {{account_calendar}} left join earlier using (account_rk)
where on_date = '2018-03-31'
    and account_rk not in (select account_rk from legs where oper_date between '2018-03-01' and '2018-03-31')
