WITH booked AS (SELECT * FROM reservations WHERE status = 'SUCCESS' AND venue_id IS NOT NULL),
days AS (
    SELECT venue_id,
        unnest(generate_series(min(reservation_date), max(reservation_date), INTERVAL 1 DAY))::DATE
            AS visit_date
    FROM booked GROUP BY venue_id
)
SELECT d.venue_id, visit_date,
    coalesce(sum(party_size) FILTER (reservation_date = visit_date), 0)::BIGINT AS visitors,
    coalesce(sum(party_size) FILTER (reservation_date > visit_date - 7), 0)::BIGINT AS visitors_7d,
    coalesce(sum(party_size), 0)::BIGINT AS visitors_28d, count(DISTINCT user_id) AS guests_28d
FROM days d LEFT JOIN booked b
    ON b.venue_id = d.venue_id AND reservation_date BETWEEN visit_date - 27 AND visit_date
GROUP BY d.venue_id, visit_date
