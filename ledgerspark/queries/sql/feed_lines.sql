-- Every record with the reason why it is bad, if it is, and its values by column name in one canonical spelling.
with spec as materialized {{feed_columns}},
formats as (
    select
        feed,
        if(feed like 'rd%', ',', ';') as sep,
        list(name) as known,
        list(name) filter (required or feed = 'f101') as needed
    from spec
    group by feed
),
records as (
    select
        *,
        array_to_string(
            list_transform(regexp_extract_all(hex(raw_record), '..'), lambda pair: chr(('0x' || pair)::int)), ''
        ) as latin
    from feed_records join formats using (feed)
    where octet_length(raw_record) > 0
),
decoded as (
    select
        *,
        case
            when feed in ('md_currency_d', 'md_exchange_rate_d') then latin
            when feed not like 'rd%' then try(decode(raw_record))
            -- Windows-1252 gives these characters to the bytes 128 to 159; five of those bytes are undefined.
            when not regexp_matches(latin, '[\x81\x8d\x8f\x90\x9d]') then translate(
                latin,
                array_to_string(list_transform(range(128, 160), lambda byte: chr(byte::int)), ''),
                '€?‚ƒ„…†‡ˆ‰Š‹Œ?Ž??‘’“”•–—˜™š›œ?žŸ'
            )
        end as line,
        replace('#("(?:[^"]|"")*"|[^"#][^#]*|)', '#', sep) as field
    from records
),
split as materialized (
    select
        line_id, feed, delivery_no, known, needed, line,
        list_transform(string_split(lower(header_line), sep), lambda name: regexp_replace(name, '^"(.*)"$', '\1'))
            as names,
        if(regexp_full_match(sep || line, '(?:' || field || ')+'), regexp_extract_all(sep || line, field, 1), null)
            as fields
    from decoded
),
cells as (
    select
        *,
        if(raw like '"%', replace(raw[2:-2], '""', '"'), raw) as unquoted,
        if(unquoted in ('', 'NaN', 'NULL'), null, unquoted) as text
    from (select line_id, feed, unnest(names) as name, unnest(fields) as raw from split)
    join spec using (feed, name)
),
typed as (
    select
        *,
        case
            when kind = 'text' then text
            when kind = 'code' and text is null then ''
            when kind = 'date' then case
                when regexp_matches(text, '0000') then null
                when feed = 'ft_balance_f'
                    then try_strptime(regexp_extract(text, '^\d\d?\.\d\d?\.\d{4}$'), '%d.%m.%Y')
                when feed = 'ft_posting_f' then try_strptime(regexp_extract(text, '^\d\d?-\d\d?-\d{4}$'), '%d-%m-%Y')
                else try_strptime(regexp_extract(text, '^\d{4}-\d\d?-\d\d?$'), '%Y-%m-%d')
            end::date::varchar
            when kind = 'int' then try_cast(regexp_extract(text, '^[+-]?\d+$') as int)::varchar
            when kind = 'bigint' then try_cast(regexp_extract(text, '^[+-]?\d+$') as bigint)::varchar
            when not regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then null
            when kind = 'money' then try_cast(text as decimal(23, 8))::varchar
            when kind = 'rate' then try_cast(text as decimal(14, 8))::varchar
            when kind = 'code' then try_cast(trunc(try_cast(text as double)) as hugeint)::varchar
        end as value
    from cells
),
per_line as (
    select
        line_id,
        bool_or(text is not null and value is null and kind = 'date') as bad_date,
        bool_or(text is not null and value is null) as bad_number,
        bool_or(required and value is null) as lacks_value,
        bool_or(length(value) > max_length) as too_long,
        list({'key': name, 'value': value}) as entries
    from typed
    group by line_id
)
select
    line_id,
    feed,
    delivery_no,
    case
        when list_unique(names) < len(names) or not list_has_all(known, names) or not list_has_all(names, needed)
            then 'header'
        when line is null then 'encoding'
        when len(fields) is distinct from len(names) then 'shape'
        when bad_date then 'date'
        when bad_number then 'number'
        when lacks_value then 'required'
        when too_long then 'length'
    end as reason,
    map_from_entries(list_sort(if(reason is null, entries, null))) as cell
from split left join per_line using (line_id)
