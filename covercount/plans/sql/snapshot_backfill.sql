WITH runs(run_time) AS (
    FROM generate_series(TIMESTAMP '2025-04-03', TIMESTAMP '2025-07-01', INTERVAL 1 DAY)
)
SELECT * FROM (${past_report_rows})
