with findings as (
    select *, 'planned_before_start' as conflict
    from rd_loan_holiday
    where loan_holiday_start_date > loan_holiday_finish_date
    union all
    select *, 'finished_before_start' from rd_loan_holiday where loan_holiday_start_date > loan_holiday_fact_finish_date
    union all
    select *, if(loan_holiday_finish_flg, 'flagged_without_finish', 'finished_without_flag')
    from rd_loan_holiday
    where loan_holiday_finish_flg = (loan_holiday_fact_finish_date is null)
)
select deal_rk, effective_from_date, conflict, count(*) as row_count from findings group by all
