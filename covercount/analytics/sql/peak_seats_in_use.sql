WITH visits AS (SELECT * FROM (${timed_visits}) WHERE party_size > 0),
loads AS (
    SELECT a.reservation_id, a.venue_id, a.starts_at, sum(b.party_size)::BIGINT AS seats
    FROM visits a JOIN visits b
        ON a.venue_id = b.venue_id AND b.starts_at <= a.starts_at AND a.starts_at < b.ends_at
    GROUP BY ALL
)
SELECT venue_id, starts_at::DATE AS visit_date, count(*) AS visits, max(seats) AS peak_seats,
    first(starts_at ORDER BY seats DESC, starts_at) AS peak_at
FROM loads GROUP BY ALL
