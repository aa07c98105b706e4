with applied as {{accepted_lines}}
select * from {{upserted_accounts}}
