WITH days AS (
    SELECT venue_id, reservation_date, sum(coalesce(party_size, 0))::BIGINT AS visitors
    FROM reservations WHERE status = 'SUCCESS' AND reservation_date < '2025-07-01' GROUP BY ALL
)
SELECT d.*, median(h.visitors::DOUBLE) AS baseline, mad(h.visitors::DOUBLE) AS spread
FROM days d JOIN days h
    ON h.venue_id = d.venue_id
    AND d.reservation_date - h.reservation_date IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY d.venue_id, d.reservation_date, d.visitors
HAVING count(*) >= 4 AND abs(d.visitors - baseline) > 6 * greatest(spread, 1)
