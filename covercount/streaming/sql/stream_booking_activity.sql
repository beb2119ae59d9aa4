SELECT window_start, channel, count(*) FILTER (op = 'I') AS tries,
    count(*) FILTER (status = 'FAILED') AS refusals,
    count(*) FILTER (status = 'CANCELLED') AS cancellations
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, changed_at) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM (SELECT DISTINCT * FROM reservation_changes WHERE op IN ('I', 'U'))
)
GROUP BY window_start, channel HAVING tries + refusals + cancellations > 0
