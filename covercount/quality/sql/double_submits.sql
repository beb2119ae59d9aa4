WITH marked AS (
    SELECT *, coalesce(created_at > lag(created_at) OVER form + INTERVAL 60 SECONDS, true)
        AS is_first
    FROM reservations
    WHERE status = 'SUCCESS' AND user_id IS NOT NULL AND slot_id IS NOT NULL
        AND created_at IS NOT NULL
    WINDOW form AS (PARTITION BY user_id, slot_id, party_size ORDER BY created_at, reservation_id)
), bursts AS (
    SELECT *, count(*) FILTER (is_first)
        OVER (PARTITION BY user_id, slot_id, party_size ORDER BY created_at, reservation_id)
            AS number
    FROM marked
)
SELECT reservation_id, first(reservation_id) OVER burst AS original_id, party_size,
    date_sub('second', first(created_at) OVER burst, created_at) AS seconds_after
FROM bursts
WINDOW burst
    AS (PARTITION BY user_id, slot_id, party_size, number ORDER BY created_at, reservation_id)
QUALIFY NOT is_first
