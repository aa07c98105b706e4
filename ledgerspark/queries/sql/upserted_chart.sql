-- md_ledger_account_s after upserting the winning records in `applied`: each column's last delivered value counts.
with states as (
    select 0 as delivery_no, null as named, * from md_ledger_account_s
    union all by name
    select
        delivery_no,
        map_keys(cell) as named,
        cell['chapter'] as chapter,
        cell['chapter_name'] as chapter_name,
        cell['section_number']::int as section_number,
        cell['section_name'] as section_name,
        cell['subsection_name'] as subsection_name,
        cell['ledger1_account']::int as ledger1_account,
        cell['ledger1_account_name'] as ledger1_account_name,
        cell['ledger_account']::int as ledger_account,
        cell['ledger_account_name'] as ledger_account_name,
        cell['characteristic'] as characteristic,
        cell['is_resident']::int as is_resident,
        cell['is_reserve']::int as is_reserve,
        cell['is_reserved']::int as is_reserved,
        cell['is_loan']::int as is_loan,
        cell['is_reserved_assets']::int as is_reserved_assets,
        cell['is_overdue']::int as is_overdue,
        cell['is_interest']::int as is_interest,
        cell['pair_account'] as pair_account,
        cell['start_date']::date as start_date,
        cell['end_date']::date as end_date,
        cell['is_rub_only']::int as is_rub_only,
        cell['min_term'] as min_term,
        cell['min_term_measure'] as min_term_measure,
        cell['max_term'] as max_term,
        cell['max_term_measure'] as max_term_measure,
        cell['ledger_acc_full_name_translit'] as ledger_acc_full_name_translit,
        cell['is_revaluation'] as is_revaluation,
        cell['is_correct'] as is_correct
    from applied
    where feed = 'md_ledger_account_s' and wins
)
select
    last(chapter order by delivery_no) filter (named is null or 'chapter' in named) as chapter,
    last(chapter_name order by delivery_no) filter (named is null or 'chapter_name' in named) as chapter_name,
    last(section_number order by delivery_no) filter (named is null or 'section_number' in named) as section_number,
    last(section_name order by delivery_no) filter (named is null or 'section_name' in named) as section_name,
    last(subsection_name order by delivery_no) filter (named is null or 'subsection_name' in named) as subsection_name,
    last(ledger1_account order by delivery_no) filter (named is null or 'ledger1_account' in named) as ledger1_account,
    last(ledger1_account_name order by delivery_no)
        filter (named is null or 'ledger1_account_name' in named) as ledger1_account_name,
    ledger_account,
    last(ledger_account_name order by delivery_no)
        filter (named is null or 'ledger_account_name' in named) as ledger_account_name,
    last(characteristic order by delivery_no) filter (named is null or 'characteristic' in named) as characteristic,
    last(is_resident order by delivery_no) filter (named is null or 'is_resident' in named) as is_resident,
    last(is_reserve order by delivery_no) filter (named is null or 'is_reserve' in named) as is_reserve,
    last(is_reserved order by delivery_no) filter (named is null or 'is_reserved' in named) as is_reserved,
    last(is_loan order by delivery_no) filter (named is null or 'is_loan' in named) as is_loan,
    last(is_reserved_assets order by delivery_no)
        filter (named is null or 'is_reserved_assets' in named) as is_reserved_assets,
    last(is_overdue order by delivery_no) filter (named is null or 'is_overdue' in named) as is_overdue,
    last(is_interest order by delivery_no) filter (named is null or 'is_interest' in named) as is_interest,
    last(pair_account order by delivery_no) filter (named is null or 'pair_account' in named) as pair_account,
    start_date,
    last(end_date order by delivery_no) filter (named is null or 'end_date' in named) as end_date,
    last(is_rub_only order by delivery_no) filter (named is null or 'is_rub_only' in named) as is_rub_only,
    last(min_term order by delivery_no) filter (named is null or 'min_term' in named) as min_term,
    last(min_term_measure order by delivery_no)
        filter (named is null or 'min_term_measure' in named) as min_term_measure,
    last(max_term order by delivery_no) filter (named is null or 'max_term' in named) as max_term,
    last(max_term_measure order by delivery_no)
        filter (named is null or 'max_term_measure' in named) as max_term_measure,
    last(ledger_acc_full_name_translit order by delivery_no)
        filter (named is null or 'ledger_acc_full_name_translit' in named) as ledger_acc_full_name_translit,
    last(is_revaluation order by delivery_no) filter (named is null or 'is_revaluation' in named) as is_revaluation,
    last(is_correct order by delivery_no) filter (named is null or 'is_correct' in named) as is_correct
from states
group by ledger_account, start_date
