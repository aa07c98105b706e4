select * exclude (on_date) from {{quarter_balances}} where on_date = date '2018-03-31'
