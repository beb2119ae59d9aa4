SELECT reservation_id, user_id, slot_id, venue_id, reservation_date, party_size,
    strftime(reservation_date, '%Y-%m') AS month
FROM reservations WHERE status = 'SUCCESS'
