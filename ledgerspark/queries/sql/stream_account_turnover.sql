select * from {{account_turnover_mart}}
