WITH changes AS (SELECT DISTINCT * FROM reservation_changes WHERE changed_at >= '2025-07-01'),
states AS (
    SELECT reservation_id, reservation_date, party_size, if(op <> 'D', status, NULL) AS status,
        changed_at, change_id
    FROM changes
    UNION ALL
    SELECT reservation_id, reservation_date, party_size, status, TIMESTAMP '-infinity', 0
    FROM reservations
), periods AS (
    SELECT *, lead(changed_at, 1, TIMESTAMP 'infinity')
        OVER (PARTITION BY reservation_id ORDER BY changed_at, change_id) AS ended_at
    FROM states
), totals AS (
    SELECT change_date, strftime(reservation_date, '%Y-%m') AS month,
        coalesce(sum(party_size) FILTER (changed_at < change_date AND ended_at >= change_date), 0)
            AS at_start,
        coalesce(sum(party_size)
            FILTER (changed_at < change_date + 1 AND ended_at >= change_date + 1), 0) AS at_end
    FROM (SELECT DISTINCT changed_at::DATE AS change_date FROM changes)
    JOIN periods ON ended_at >= change_date
    WHERE status = 'SUCCESS' GROUP BY ALL
)
SELECT change_date, month, (at_end - at_start)::BIGINT AS change, at_end::BIGINT AS total_visitors
FROM totals WHERE at_end <> at_start
