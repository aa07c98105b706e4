-- The columns that each feed may name: their type, whether they are required, and their length limit.
with specs(feed, spec) as (
    values
    ('ft_balance_f', 'on_date:date! account_rk:bigint! currency_rk:bigint balance_out:money'),
    ('ft_posting_f', 'oper_date:date! credit_account_rk:bigint! debet_account_rk:bigint!
        credit_amount:money debet_amount:money'),
    ('md_account_d', 'data_actual_date:date! data_actual_end_date:date! account_rk:bigint! account_number:text20!
        char_type:text1! currency_rk:bigint! currency_code:text3! department_rk:bigint'),
    ('md_currency_d', 'currency_rk:bigint! data_actual_date:date! data_actual_end_date:date currency_code:code3
        code_iso_char:text3 currency_name:text'),
    ('md_exchange_rate_d', 'data_actual_date:date! data_actual_end_date:date currency_rk:bigint! reduced_cource:rate
        code_iso_num:text3'),
    ('md_ledger_account_s', 'chapter:text1 chapter_name:text16 section_number:int section_name:text22
        subsection_name:text21 ledger1_account:int ledger1_account_name:text47 ledger_account:int!
        ledger_account_name:text153 characteristic:text1 is_resident:int is_reserve:int is_reserved:int is_loan:int
        is_reserved_assets:int is_overdue:int is_interest:int pair_account:text5 start_date:date! end_date:date
        is_rub_only:int min_term:text1 min_term_measure:text1 max_term:text1 max_term_measure:text1
        ledger_acc_full_name_translit:text1 is_revaluation:text1 is_correct:text1'),
    ('rd_deal_info', 'deal_rk:bigint! deal_num:text deal_name:text deal_sum:money client_rk:bigint agreement_rk:bigint
        deal_start_date:date department_rk:bigint product_rk:bigint deal_type_cd:text effective_from_date:date!
        effective_to_date:date'),
    ('rd_product', 'product_rk:bigint! product_name:text effective_from_date:date! effective_to_date:date'),
    ('f101', 'from_date:date to_date:date chapter:text1 ledger_account:text5 characteristic:text1
        balance_in_rub:money balance_in_val:money balance_in_total:money
        turn_deb_rub:money turn_deb_val:money turn_deb_total:money
        turn_cre_rub:money turn_cre_val:money turn_cre_total:money
        balance_out_rub:money balance_out_val:money balance_out_total:money')
)
select
    feed,
    split_part(item, ':', 1) as name,
    regexp_extract(item, ':([a-z]+)', 1) as kind,
    ends_with(item, '!') as required,
    try_cast(regexp_extract(item, ':[a-z]+([0-9]+)', 1) as int) as max_length
from (select feed, unnest(regexp_extract_all(spec, '\S+')) as item from specs)
