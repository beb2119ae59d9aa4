WITH grouped_slots AS (SELECT reservation_time AS grp, * FROM reservation_slots)
SELECT (row_number() OVER (ORDER BY grp NULLS FIRST))::INTEGER AS position,
    ${hour_label} AS hour, avg_occupancy, sold_out_rate, preference_score
FROM (SELECT grp AS reservation_time, * FROM (${demand_measures}))
