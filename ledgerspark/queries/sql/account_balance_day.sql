select * from {{quarter_balances}} where on_date = date '2018-01-01'
