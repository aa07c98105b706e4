-- Every account's version on every day of the quarter on which it has one.
select distinct on (on_date, account_rk) on_date, a.*
from (select unnest(generate_series(date '2018-01-01', date '2018-03-31', interval 1 day))::date as on_date)
join md_account_d a on on_date between data_actual_date and data_actual_end_date
order by data_actual_date desc
