SELECT *, counter_seats - booked_seats AS difference
FROM (
    SELECT s.slot_id, s.max_capacity::BIGINT - s.remaining_capacity AS counter_seats,
        coalesce(sum(party_size), 0)::BIGINT AS booked_seats, count(reservation_id) AS bookings
    FROM reservation_slots s
    LEFT JOIN reservations r ON r.slot_id = s.slot_id AND r.status = 'SUCCESS'
    GROUP BY ALL
)
WHERE difference IS DISTINCT FROM 0
