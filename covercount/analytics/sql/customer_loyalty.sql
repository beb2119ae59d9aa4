WITH days AS (
    SELECT user_id, reservation_date, sum(coalesce(party_size, 0)) AS n,
        reservation_date - lag(reservation_date)
            OVER (PARTITION BY user_id ORDER BY reservation_date)
            AS gap
    FROM reservations
    WHERE status = 'SUCCESS' AND user_id IS NOT NULL AND reservation_date < '2025-07-01'
    GROUP BY user_id, reservation_date
), guests AS (
    SELECT user_id, (DATE '2025-07-01' - max(reservation_date))::INTEGER AS recency_days,
        count(*) AS visit_days, sum(n)::BIGINT AS visitors, median(gap::DOUBLE) AS median_gap_days
    FROM days GROUP BY user_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY visit_days) - 1) // count(*) OVER ())::INTEGER
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY visitors) - 1) // count(*) OVER ())::INTEGER AS volume_score
FROM guests
