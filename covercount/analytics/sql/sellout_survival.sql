WITH ends AS (
    SELECT *, if(status = 'SOLD_OUT', updated_at,
        least(reservation_date + to_seconds(reservation_time), TIMESTAMP '2025-07-01')) AS ended
    FROM reservation_slots
    WHERE max_capacity > 0 AND reservation_date IS NOT NULL AND reservation_time IS NOT NULL
), counts AS (
    SELECT isodow(reservation_date)::INTEGER AS weekday,
        date_sub('hour', created_at, ended) AS hours,
        count(*) AS n, count(*) FILTER (status = 'SOLD_OUT') AS sellouts
    FROM ends WHERE ended >= created_at GROUP BY ALL
), risks AS (
    SELECT *, (sum(n) OVER (PARTITION BY weekday ORDER BY hours DESC))::BIGINT AS at_risk
    FROM counts
)
SELECT weekday, hours, at_risk, sellouts,
    product((at_risk - sellouts) / at_risk) OVER (PARTITION BY weekday ORDER BY hours) AS still_open
FROM risks WHERE sellouts > 0
