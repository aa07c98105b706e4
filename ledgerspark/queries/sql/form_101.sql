select * from {{form_101_quarter}} where from_date = date '2018-01-01'
