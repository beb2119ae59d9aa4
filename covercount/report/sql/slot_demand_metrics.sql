WITH grouped_slots AS (SELECT venue_id AS grp, * FROM reservation_slots)
SELECT grp AS venue_id, slots, avg_occupancy, sold_out_rate, speed_score, preference_score
FROM (${demand_measures})
