select * from {{corrected_opening_report}}
