WITH changes AS (
    SELECT 'reservation_changes' AS feed, reservation_id AS row_id, change_id, changed_at,
        received_at, count(*) AS copies
    FROM reservation_changes GROUP BY ALL
    UNION ALL
    SELECT 'slot_changes', slot_id, change_id, changed_at, received_at, count(*)
    FROM slot_changes GROUP BY ALL
)
SELECT feed, changed_at::DATE AS change_date, sum(copies)::BIGINT AS deliveries,
    count(*) AS changes,
    max(date_sub('second', changed_at, received_at)) AS max_delay_seconds,
    count(*) FILTER (received_at::DATE > changed_at::DATE) AS missed_day,
    count(*) FILTER (EXISTS (
        FROM changes later
        WHERE later.feed = c.feed AND later.row_id = c.row_id AND later.received_at < c.received_at
            AND (later.changed_at, later.change_id) > (c.changed_at, c.change_id)
    )) AS overtaken
FROM changes c GROUP BY feed, change_date
