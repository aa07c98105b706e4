-- Every deal's version on every day from 2017 to March 2018, and whether the deal is on holiday that day.
with days as (select unnest(generate_series(date '2017-01-01', date '2018-03-31', interval 1 day))::date as on_date),
in_force as (
    select distinct on (on_date, deal_rk) on_date, deal_rk, product_rk, client_rk, ifnull(deal_sum, 0) as amount
    from days join {{deal_cleanup}} on on_date between effective_from_date and effective_to_date
    order by effective_from_date desc
),
paused as (
    select distinct on_date, deal_rk
    from days join rd_loan_holiday on on_date between effective_from_date and effective_to_date
    where on_date between loan_holiday_start_date and ifnull(loan_holiday_fact_finish_date, loan_holiday_finish_date)
)
select in_force.*, paused.deal_rk is not null as on_holiday
from in_force left join paused using (on_date, deal_rk)
