-- Every posting with the ledger accounts and rouble amounts of both its sides; null amounts count as 0.
with rated as materialized {{rated_account_days}}
select
    oper_date,
    debet_amount,
    payer.currency_rk as debet_currency_rk,
    payer.ledger_account as debet_ledger,
    payee.ledger_account as credit_ledger,
    ifnull((debet_amount * payer.rate)::decimal(31, 8), 0) as debet_rub,
    ifnull((credit_amount * payee.rate)::decimal(31, 8), 0) as credit_rub
from ft_posting_f
join rated payer on payer.account_rk = debet_account_rk and payer.on_date = oper_date
join rated payee on payee.account_rk = credit_account_rk and payee.on_date = oper_date
