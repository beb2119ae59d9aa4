WITH refusals AS (
    SELECT f.reservation_id, f.venue_id,
        first(b.venue_id ORDER BY b.created_at, b.reservation_id) AS next_venue
    FROM reservations f LEFT JOIN reservations b
        ON b.user_id = f.user_id AND b.status = 'SUCCESS' AND b.venue_id IS NOT NULL
        AND b.created_at > f.created_at AND b.created_at <= f.created_at + INTERVAL 1 DAY
    WHERE f.status = 'FAILED'
        AND f.user_id IS NOT NULL AND f.venue_id IS NOT NULL AND f.created_at IS NOT NULL
    GROUP BY ALL
)
SELECT venue_id, count(*) AS refusals, count(*) FILTER (next_venue = venue_id) AS kept,
    count(*) FILTER (next_venue <> venue_id) AS went_elsewhere,
    count(*) FILTER (next_venue IS NULL) AS lost
FROM refusals GROUP BY venue_id
