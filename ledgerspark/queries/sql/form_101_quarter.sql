select
    from_date,
    to_date,
    chapter,
    ledger_account,
    characteristic,
    sum(if(is_rub, balance_in, 0))::decimal(23, 8) as balance_in_rub,
    sum(if(is_rub, 0, balance_in))::decimal(23, 8) as balance_in_val,
    sum(balance_in)::decimal(23, 8) as balance_in_total,
    sum(if(is_rub, turn_deb, 0))::decimal(23, 8) as turn_deb_rub,
    sum(if(is_rub, 0, turn_deb))::decimal(23, 8) as turn_deb_val,
    sum(turn_deb)::decimal(23, 8) as turn_deb_total,
    sum(if(is_rub, turn_cre, 0))::decimal(23, 8) as turn_cre_rub,
    sum(if(is_rub, 0, turn_cre))::decimal(23, 8) as turn_cre_val,
    sum(turn_cre)::decimal(23, 8) as turn_cre_total,
    sum(if(is_rub, balance_out, 0))::decimal(23, 8) as balance_out_rub,
    sum(if(is_rub, 0, balance_out))::decimal(23, 8) as balance_out_val,
    sum(balance_out)::decimal(23, 8) as balance_out_total
from {{monthly_account_sheets}}
group by all
