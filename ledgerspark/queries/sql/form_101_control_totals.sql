with lines as (
    select from_date, chapter, ledger_account, characteristic, ifnull(columns('^(balance|turn)_'), 0)::decimal(38, 8)
    from {{form_101_import}}
),
rules as (
    select
        from_date,
        chapter,
        ledger_account,
        characteristic,
        unnest(['balance_in', 'turn_deb', 'turn_cre', 'balance_out', 'roll_forward']) as rule_name,
        unnest([balance_in_total, turn_deb_total, turn_cre_total, balance_out_total, balance_out_total]) as stated,
        unnest([
            balance_in_rub + balance_in_val,
            turn_deb_rub + turn_deb_val,
            turn_cre_rub + turn_cre_val,
            balance_out_rub + balance_out_val,
            balance_in_total + map {'А': 1, 'П': -1}[characteristic] * (turn_deb_total - turn_cre_total)
        ]) as expected
    from lines
)
select * from rules where stated <> expected
