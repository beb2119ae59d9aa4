SELECT c.reservation_id, c.slot_id, c.updated_at AS cancelled_at,
    b.reservation_id AS next_reservation_id,
    date_sub('minute', c.updated_at, b.created_at) AS minutes_to_resale
FROM reservations c
LEFT JOIN reservations b
    ON b.slot_id = c.slot_id AND b.status = 'SUCCESS' AND b.created_at > c.updated_at
WHERE c.status = 'CANCELLED' AND c.slot_id IS NOT NULL AND c.updated_at IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY c.reservation_id ORDER BY b.created_at, b.reservation_id) = 1
