WITH grouped_slots AS (
    SELECT {
        'level': level,
        'month': if(level & 4 = 0, strftime(reservation_date, '%Y-%m'), NULL),
        'weekday': if(level & 2 = 0, isodow(reservation_date)::INTEGER, NULL),
        'hour': if(level & 1 = 0, floor(reservation_time / 3600)::INTEGER, NULL)
    } AS grp, *
    FROM (SELECT *, unnest(range(8))::INTEGER AS level FROM reservation_slots)
)
SELECT grp.*, slots, avg_occupancy, sold_out_rate, speed_score, preference_score
FROM (${demand_measures})
