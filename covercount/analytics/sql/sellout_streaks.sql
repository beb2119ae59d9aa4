WITH RECURSIVE full_dates AS (
    SELECT venue_id, reservation_time, reservation_date AS day FROM reservation_slots
    WHERE venue_id IS NOT NULL AND reservation_date IS NOT NULL AND reservation_time IS NOT NULL
    GROUP BY ALL HAVING count(*) = count(*) FILTER (status = 'SOLD_OUT')
), runs AS (
    SELECT venue_id, reservation_time, day AS first_date, day FROM full_dates
    ANTI JOIN (SELECT * REPLACE (day + 7 AS day) FROM full_dates)
        USING (venue_id, reservation_time, day)
    UNION ALL
    SELECT venue_id, reservation_time, first_date, day
    FROM (SELECT * REPLACE (day + 7 AS day) FROM runs)
    JOIN full_dates USING (venue_id, reservation_time, day)
)
SELECT venue_id, reservation_time, first_date, max(day) AS last_date, count(*)::INTEGER AS weeks
FROM runs GROUP BY ALL HAVING count(*) >= 3
