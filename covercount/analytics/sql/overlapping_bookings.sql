WITH visits AS (${timed_visits})
SELECT a.reservation_id, a.user_id, a.starts_at, a.ends_at, count(*) AS overlap_count
FROM visits a JOIN visits b
    ON a.user_id = b.user_id AND a.reservation_id <> b.reservation_id
    AND a.starts_at < b.ends_at AND b.starts_at < a.ends_at
GROUP BY ALL
