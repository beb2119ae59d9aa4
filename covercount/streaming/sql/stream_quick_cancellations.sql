SELECT DISTINCT b.change_id AS booking_change_id, c.change_id AS cancel_change_id, reservation_id,
    b.user_id, b.changed_at AS booked_at,
        date_sub('second', b.changed_at, c.changed_at) AS seconds_held
FROM reservation_changes b JOIN reservation_changes c USING (reservation_id)
WHERE b.op = 'I' AND c.op = 'U' AND c.status = 'CANCELLED'
    AND c.changed_at BETWEEN b.changed_at AND b.changed_at + INTERVAL 60 MINUTES
