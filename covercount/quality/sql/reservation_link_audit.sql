SELECT reservation_id, 'missing_user' AS problem FROM reservations ANTI JOIN users USING (user_id)
UNION ALL
SELECT reservation_id, 'missing_slot' FROM reservations ANTI JOIN reservation_slots USING (slot_id)
UNION ALL
SELECT reservation_id, 'missing_venue' FROM reservations ANTI JOIN venues USING (venue_id)
UNION ALL
SELECT reservation_id, 'date_mismatch' FROM reservations r JOIN reservation_slots s USING (slot_id)
WHERE r.reservation_date <> s.reservation_date
UNION ALL
SELECT reservation_id, 'venue_mismatch' FROM reservations r JOIN reservation_slots s USING (slot_id)
WHERE r.venue_id <> s.venue_id
