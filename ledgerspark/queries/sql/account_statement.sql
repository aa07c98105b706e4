select
    account_rk,
    row_number() over statement as line_no,
    oper_date,
    received_at,
    side,
    counter_account_rk,
    amount,
    sum(ifnull(if(side = 'D', amount, -amount), 0)) over statement as running_net
from {{posting_legs}}
window statement as (
    partition by account_rk order by oper_date, received_at, side, counter_account_rk, amount rows unbounded preceding
)
