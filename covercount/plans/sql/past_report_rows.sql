-- The flat documents of `runs(run_time)`, each from the rows created before it.
WITH audiences AS (SELECT run_time AS audience, run_time::VARCHAR AS generated_at FROM runs),
audience_slots AS (
    SELECT * FROM audiences JOIN reservation_slots ON coalesce(created_at < audience, true)
), audience_reservations AS (
    SELECT * FROM audiences JOIN reservations ON coalesce(created_at < audience, true)
), audience_users AS (
    SELECT * FROM audiences JOIN users ON coalesce(created_at < audience, true)
)
SELECT audience::DATE AS run_date, * EXCLUDE (audience) FROM (${report_rows})
