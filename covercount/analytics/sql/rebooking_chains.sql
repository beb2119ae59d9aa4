WITH RECURSIVE walks AS (
    SELECT reservation_id, [reservation_id] AS path, rebooked_from, reservation_date
    FROM reservations WHERE rebooked_from IS NOT NULL
    UNION ALL
    SELECT w.reservation_id, list_append(path, r.reservation_id), r.rebooked_from,
        r.reservation_date
    FROM walks w JOIN reservations r ON r.reservation_id = w.rebooked_from
    WHERE NOT list_contains(path, r.reservation_id)
), ends AS (SELECT w.* FROM walks w ANTI JOIN reservations r ON r.reservation_id = w.rebooked_from)
SELECT reservation_id, path[-1] AS root_id, (len(path) - 1)::INTEGER AS moves,
    (r.reservation_date - ends.reservation_date)::INTEGER AS days_postponed, path IS NULL AS looped
FROM reservations r LEFT JOIN ends USING (reservation_id) WHERE r.rebooked_from IS NOT NULL
