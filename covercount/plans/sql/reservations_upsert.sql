WITH last_changes AS (
    SELECT * FROM reservation_changes
    QUALIFY row_number()
        OVER (PARTITION BY reservation_id ORDER BY changed_at DESC, change_id DESC) = 1
), applied AS (
    SELECT c.* FROM last_changes c LEFT JOIN reservations r USING (reservation_id)
    WHERE coalesce(r.updated_at <= c.changed_at, true)
)
SELECT * FROM reservations ANTI JOIN applied USING (reservation_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, op, changed_at, received_at), changed_at AS updated_at
FROM applied WHERE op <> 'D'
