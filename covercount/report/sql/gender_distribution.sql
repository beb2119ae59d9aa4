WITH spellings AS (
    SELECT ${gender_label} AS label, n, sum(n) OVER () AS total
    FROM (SELECT gender, count(*) AS n FROM users GROUP BY ALL)
)
SELECT label AS gender, sum((2000 * n + total) // (2 * total)) / 10 AS ratio
FROM spellings GROUP BY label
