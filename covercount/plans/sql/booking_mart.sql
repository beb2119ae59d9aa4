SELECT reservation_id, user_id, slot_id, r.venue_id, r.reservation_date, party_size, r.status,
    channel, strftime(r.reservation_date, '%Y-%m') AS month,
    if(r.reservation_date IS NULL, NULL,
        EXISTS (FROM holidays WHERE holiday_date = r.reservation_date)) AS is_holiday,
    reservation_time, region, category, age_group, gender,
    if(r.status = 'SUCCESS', coalesce(party_size, 0), 0) AS visitors, visit_number
FROM reservations r
LEFT JOIN reservation_slots USING (slot_id)
LEFT JOIN venues v ON v.venue_id = r.venue_id
LEFT JOIN (${clean_users}) USING (user_id)
LEFT JOIN (
    SELECT reservation_id, row_number()
        OVER (PARTITION BY user_id ORDER BY reservation_date, reservation_id) AS visit_number
    FROM reservations
    WHERE status = 'SUCCESS' AND user_id IS NOT NULL AND reservation_date IS NOT NULL
) USING (reservation_id)
