with latest as (
    select *
    from rd_loan_holiday
    where deal_rk is not null and loan_holiday_start_date is not null
    qualify effective_from_date = max(effective_from_date) over (partition by deal_rk, loan_holiday_start_date)
)
select
    deal_rk,
    loan_holiday_start_date,
    max(ifnull(loan_holiday_fact_finish_date, loan_holiday_finish_date)) as finish_date,
    max(loan_holiday_last_possible_date) as last_possible_date,
    (finish_date - last_possible_date)::int as days_over
from latest
group by deal_rk, loan_holiday_start_date
having finish_date > last_possible_date
