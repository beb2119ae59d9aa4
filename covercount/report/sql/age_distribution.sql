WITH spellings AS (
    SELECT ${age_label} AS label, n, sum(n) OVER () AS total
    FROM (SELECT age_group, count(*) AS n FROM users GROUP BY ALL)
)
SELECT label AS age_group, sum((2000 * n + total) // (2 * total)) / 10 AS ratio
FROM spellings GROUP BY label
