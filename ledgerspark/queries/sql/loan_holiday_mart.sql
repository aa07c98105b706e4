select distinct on (deal.deal_rk, deal.effective_from_date)
    deal.deal_rk,
    holiday.effective_from_date,
    holiday.effective_to_date,
    agreement_rk,
    client_rk,
    department_rk,
    deal.product_rk,
    product_name,
    deal_type_cd,
    deal_start_date,
    deal_name,
    deal_num as deal_number,
    deal_sum,
    holiday.* exclude (deal_rk, effective_from_date, effective_to_date)
from rd_deal_info deal
left join rd_loan_holiday holiday using (deal_rk, effective_from_date)
left join rd_product product using (product_rk, effective_from_date)
order by
    row_seq,
    product_name desc,
    loan_holiday_type_cd desc,
    loan_holiday_start_date desc,
    loan_holiday_finish_date desc,
    loan_holiday_fact_finish_date desc,
    loan_holiday_finish_flg desc,
    loan_holiday_last_possible_date desc,
    holiday.effective_to_date desc
