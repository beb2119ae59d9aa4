WITH visits AS (
    SELECT user_id, reservation_date,
        min(reservation_date) OVER (PARTITION BY user_id) AS first_visit,
        strftime(first_visit, '%Y-%m') AS cohort
    FROM reservations
    WHERE status = 'SUCCESS' AND user_id IS NOT NULL AND reservation_date IS NOT NULL
), sizes AS (SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM visits GROUP BY ALL)
SELECT cohort, date_diff('month', first_visit, reservation_date)::INTEGER AS months_since,
    count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM visits JOIN sizes USING (cohort) GROUP BY cohort, months_since, cohort_size
