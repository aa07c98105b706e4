select
    account_rk,
    chapter,
    ledger_account,
    characteristic,
    is_rub,
    count(*) over (partition by account_rk) as class_count,
    balance_in,
    turn_deb,
    turn_cre,
    balance_out
from {{monthly_account_sheets}}
where from_date = date '2018-01-01'
