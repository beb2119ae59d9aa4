SELECT reservation_id, user_id, party_size, s.venue_id,
    s.reservation_date + to_seconds(reservation_time) AS starts_at,
    starts_at + to_minutes(if(dining_minutes > 0, dining_minutes, 90)) AS ends_at
FROM reservations r JOIN reservation_slots s USING (slot_id)
LEFT JOIN venues v ON v.venue_id = s.venue_id
WHERE r.status = 'SUCCESS' AND s.venue_id IS NOT NULL AND starts_at IS NOT NULL
