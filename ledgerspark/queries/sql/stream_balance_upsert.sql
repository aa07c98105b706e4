-- Every good record counts as a file of its own.
with applied as (
    select feed, cell, true as wins, row_number() over (order by lines.delivery_no, line_id) as delivery_no
    from {{feed_lines}} lines
    where reason is null
)
select * from {{upserted_snapshots}}
