WITH fields AS (
    SELECT line_id, unnest(['max_capacity', 'remaining_capacity']) AS field,
        unnest(string_split(raw_line, chr(9))[3:4]) AS raw_value
    FROM slot_dump_lines
), bare AS (
    SELECT *, trim(raw_value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS text
    FROM fields
)
SELECT line_id, field, raw_value,
    if(regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), 0) AS as_float,
    coalesce(if(regexp_full_match(text, '[+-]?[0-9]+'), try_cast(text AS BIGINT), NULL), 0)
        AS as_int
FROM bare
