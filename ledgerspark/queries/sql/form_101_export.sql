select
    row_number() over (order by report.ledger_account, report.characteristic, report.chapter nulls last) as line_no,
    * replace (
        nullif(chapter, '') as chapter,
        nullif(ledger_account, '') as ledger_account,
        nullif(characteristic, '') as characteristic
    )
from {{form_101}} report
