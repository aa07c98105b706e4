select
    cell['from_date']::date as from_date,
    cell['to_date']::date as to_date,
    cell['chapter'] as chapter,
    cell['ledger_account'] as ledger_account,
    cell['characteristic'] as characteristic,
    cell['balance_in_rub']::decimal(23, 8) as balance_in_rub,
    cell['balance_in_val']::decimal(23, 8) as balance_in_val,
    cell['balance_in_total']::decimal(23, 8) as balance_in_total,
    cell['turn_deb_rub']::decimal(23, 8) as turn_deb_rub,
    cell['turn_deb_val']::decimal(23, 8) as turn_deb_val,
    cell['turn_deb_total']::decimal(23, 8) as turn_deb_total,
    cell['turn_cre_rub']::decimal(23, 8) as turn_cre_rub,
    cell['turn_cre_val']::decimal(23, 8) as turn_cre_val,
    cell['turn_cre_total']::decimal(23, 8) as turn_cre_total,
    cell['balance_out_rub']::decimal(23, 8) as balance_out_rub,
    cell['balance_out_val']::decimal(23, 8) as balance_out_val,
    cell['balance_out_total']::decimal(23, 8) as balance_out_total
from {{accepted_lines}}
where feed = 'f101'
qualify delivery_no = max(delivery_no) over () and line_id is not null
