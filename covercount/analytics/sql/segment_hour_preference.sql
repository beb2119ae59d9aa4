SELECT *, bookings / sum(bookings) OVER (PARTITION BY age_group, gender) AS share,
    share * sum(bookings) OVER () / sum(bookings) OVER (PARTITION BY hour) AS lift
FROM (
    SELECT age_group, gender, floor(reservation_time / 3600)::INTEGER AS hour, count(*) AS bookings
    FROM reservations r JOIN (${clean_users}) USING (user_id) JOIN reservation_slots USING (slot_id)
    WHERE r.status = 'SUCCESS' AND reservation_time IS NOT NULL GROUP BY ALL
)
