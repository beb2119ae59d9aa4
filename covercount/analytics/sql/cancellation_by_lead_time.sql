SELECT channel,
    CASE WHEN days IS NULL THEN 'unknown' WHEN days < 0 THEN 'after_visit'
        WHEN days = 0 THEN 'same_day'
        WHEN days <= 3 THEN '1_3' WHEN days <= 7 THEN '4_7' WHEN days <= 14 THEN '8_14'
        ELSE '15_plus' END AS lead_band,
    count(*) FILTER (status = 'SUCCESS') AS successful,
    count(*) FILTER (status = 'CANCELLED') AS cancelled,
    count(*) FILTER (status = 'FAILED') AS failed,
    count(*) FILTER (coalesce(status, '') NOT IN ('SUCCESS', 'CANCELLED', 'FAILED')) AS other,
    100 * cancelled / nullif(successful + cancelled, 0) AS cancel_rate
FROM (SELECT *, reservation_date - created_at::DATE AS days FROM reservations)
GROUP BY 1, 2
