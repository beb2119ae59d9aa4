WITH totals AS (
    SELECT venue_id, date_trunc('month', reservation_date)::TIMESTAMP AS first_day,
        sum(party_size) AS n
    FROM reservations
    WHERE status = 'SUCCESS' AND venue_id IS NOT NULL AND reservation_date IS NOT NULL GROUP BY ALL
), series AS (
    SELECT venue_id, first_day, coalesce(n, 0)::BIGINT AS n
    FROM (
        SELECT venue_id,
            unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
        FROM totals GROUP BY venue_id
    ) LEFT JOIN totals USING (venue_id, first_day)
)
SELECT s.venue_id, strftime(s.first_day, '%Y-%m') AS month, s.n AS visitors,
    100 * (s.n - m.n) / m.n AS month_growth, 100 * (s.n - y.n) / y.n AS year_growth,
    (rank() OVER (PARTITION BY s.first_day ORDER BY s.n DESC))::INTEGER AS rank
FROM series s
LEFT JOIN series m
    ON m.venue_id = s.venue_id AND m.first_day = s.first_day - INTERVAL 1 MONTH AND m.n > 0
LEFT JOIN series y
    ON y.venue_id = s.venue_id AND y.first_day = s.first_day - INTERVAL 1 YEAR AND y.n > 0
