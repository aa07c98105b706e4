with snapshots as (
    select on_date, account_rk, balance_out as snapshot_balance, true as has_snapshot
    from ft_balance_f
    where account_rk in (select account_rk from rd_account_balance)
),
daily as (
    select effective_date as on_date, account_rk, max(account_out_sum) as daily_balance, true as has_daily
    from rd_account_balance
    where account_rk is not null and effective_date in (select on_date from ft_balance_f)
    group by all
)
select
    on_date,
    account_rk,
    snapshot_balance,
    daily_balance,
    (snapshot_balance - daily_balance)::decimal(23, 8) as difference,
    case
        when has_snapshot is null then 'no_snapshot'
        when has_daily is null then 'no_daily'
        when snapshot_balance is not distinct from daily_balance then 'match'
        else 'differs'
    end as status
from snapshots full join daily using (on_date, account_rk)
