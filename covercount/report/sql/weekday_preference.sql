WITH grouped_slots AS (SELECT isodow(reservation_date) AS grp, * FROM reservation_slots)
SELECT (row_number() OVER (ORDER BY grp NULLS FIRST))::INTEGER AS position,
    substr('월화수목금토일', grp, 1) AS weekday, avg_occupancy, sold_out_rate, preference_score
FROM (${demand_measures})
