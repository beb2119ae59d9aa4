WITH spellings AS (
    SELECT 'age_group' AS attribute, ${age_label} AS label, count(*) AS n FROM users
    GROUP BY age_group
    UNION ALL
    SELECT 'gender', ${gender_label}, count(*) FROM users GROUP BY gender
), shares AS (
    SELECT *, (2000 * n + total) // (2 * total) AS tenths
    FROM (SELECT *, (SELECT count(*) FROM users) AS total FROM spellings)
)
SELECT attribute, label, sum(n)::BIGINT AS user_count, count(*) AS spellings,
    100 * sum(n) / max(total) AS true_ratio, sum(tenths) / 10 AS published_ratio,
    sum(if(tenths = 0, n, 0))::BIGINT AS hidden_users
FROM shares GROUP BY ALL
