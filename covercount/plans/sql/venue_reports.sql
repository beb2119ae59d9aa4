WITH audiences AS (SELECT venue_id AS audience, '2025-07-01 00:00:00' AS generated_at FROM venues),
audience_slots AS (SELECT * FROM audiences JOIN reservation_slots ON venue_id = audience),
audience_reservations AS (SELECT * FROM audiences JOIN reservations ON venue_id = audience),
audience_users AS (
    SELECT DISTINCT audience, user_id, age_group, gender
    FROM audience_reservations JOIN users USING (user_id) WHERE status = 'SUCCESS'
)
SELECT audience AS venue_id, * EXCLUDE (audience) FROM (${report_rows})
