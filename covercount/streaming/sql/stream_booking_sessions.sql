WITH marked AS (
    SELECT *, changed_at - INTERVAL 30 MINUTES
        > lag(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at, change_id) AS is_new
    FROM (SELECT DISTINCT * FROM reservation_changes WHERE op = 'I' AND user_id IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY changed_at, change_id)
        AS number
    FROM marked
)
SELECT user_id, min(changed_at) AS session_start, max(changed_at) AS session_end, count(*) AS tries,
    count(*) FILTER (status = 'FAILED') AS refused,
    last(status ORDER BY changed_at, change_id) AS last_status
FROM numbered GROUP BY user_id, number
