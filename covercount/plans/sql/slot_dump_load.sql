-- A date or timestamp is well formed if printing it gives back the same text.
WITH split AS (
    SELECT line_id, venue_id, string_split(regexp_replace(raw_line, '\r\z', ''), chr(9)) AS f,
        [if(len(x) = 19 AND try_cast(x AS TIMESTAMP)::VARCHAR = x, try_cast(x AS TIMESTAMP), NULL)
            FOR x IN f] AS moments,
        [if(regexp_full_match(x, '[+-]?[0-9]+'), try_cast(x AS INTEGER), NULL) FOR x IN f]
            AS numbers
    FROM slot_dump_lines
), typed AS (
    SELECT *,
        if(len(f[1]) = 10 AND try_cast(f[1] AS DATE)::VARCHAR = f[1], try_cast(f[1] AS DATE), NULL)
            AS day,
        if(moments[2] IS NOT NULL OR regexp_full_match(f[2], '[0-9]{2}:[0-5][0-9]:[0-5][0-9]'),
            epoch(try_cast(right(f[2], 8) AS INTERVAL))::INTEGER, NULL) AS seconds
    FROM split
), judged AS (
    SELECT *, CASE
        WHEN len(f) IS DISTINCT FROM 7 THEN 'field_count'
        WHEN day IS NULL AND f[1] <> '\N' THEN 'reservation_date'
        WHEN seconds IS NULL AND f[2] <> '\N' THEN 'reservation_time'
        WHEN numbers[3] IS NULL AND f[3] <> '\N' THEN 'max_capacity'
        WHEN numbers[4] IS NULL AND f[4] <> '\N' THEN 'remaining_capacity'
        WHEN moments[6] IS NULL AND f[6] <> '\N' THEN 'created_at'
        WHEN moments[7] IS NULL AND f[7] <> '\N' THEN 'updated_at'
    END AS reject_reason
    FROM typed
)
SELECT line.line_id, line.venue_id, ok.day AS reservation_date, ok.seconds AS reservation_time,
    ok.numbers[3] AS max_capacity, ok.numbers[4] AS remaining_capacity,
    nullif(ok.f[5], '\N') AS status, ok.moments[6] AS created_at, ok.moments[7] AS updated_at,
    line.reject_reason
FROM judged line LEFT JOIN judged ok ON ok.line_id = line.line_id AND ok.reject_reason IS NULL
