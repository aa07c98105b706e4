select
    case grouping(group_code, section_code) when 1 then 'group' when 2 then 'section' else 'chapter' end as level_name,
    chapter,
    coalesce(group_code, section_code) as code,
    characteristic,
    sum(balance_in_total) as balance_in_total,
    sum(turn_deb_total) as turn_deb_total,
    sum(turn_cre_total) as turn_cre_total,
    sum(balance_out_total) as balance_out_total
from (select *, ledger_account[:3] as group_code, ledger_account[:1] as section_code from {{form_101}})
group by chapter, characteristic, grouping sets ((group_code), (section_code), ())
