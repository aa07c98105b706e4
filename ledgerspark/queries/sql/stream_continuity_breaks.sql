select * from {{balance_continuity_breaks}}
