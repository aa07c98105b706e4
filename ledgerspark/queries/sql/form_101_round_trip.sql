-- Text that spells a null token comes back as null.
select * replace (
    nullif(chapter, '') as chapter,
    if(ledger_account in ('', 'NaN', 'NULL'), null, ledger_account) as ledger_account,
    nullif(characteristic, '') as characteristic
)
from {{form_101}}
