WITH kinds AS (
    SELECT isodow(reservation_date)::INTEGER AS weekday,
        CASE
            WHEN reservation_date IN (SELECT holiday_date FROM holidays) THEN 'holiday'
            WHEN reservation_date + 1 IN (SELECT holiday_date FROM holidays) THEN 'eve'
            ELSE 'ordinary'
        END AS day_kind,
        count(*) AS slots,
        coalesce(favg(100 * (max_capacity::BIGINT - remaining_capacity) / max_capacity)
            FILTER (max_capacity > 0), 0) AS avg_occupancy,
        100 * count(*) FILTER (status = 'SOLD_OUT') / count(*) AS sold_out_rate
    FROM reservation_slots WHERE reservation_date IS NOT NULL GROUP BY 1, 2
)
SELECT k.*, k.avg_occupancy / nullif(usual.avg_occupancy, 0) AS occupancy_lift
FROM kinds k LEFT JOIN kinds usual ON usual.weekday = k.weekday AND usual.day_kind = 'ordinary'
