WITH audiences AS (SELECT 0 AS audience, '2025-07-01 00:00:00' AS generated_at),
audience_slots AS (SELECT 0 AS audience, * FROM reservation_slots),
audience_reservations AS (SELECT 0 AS audience, * FROM reservations),
audience_users AS (SELECT 0 AS audience, * FROM users)
SELECT * EXCLUDE (audience) FROM (${report_rows})
