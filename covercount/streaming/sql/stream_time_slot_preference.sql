WITH grouped_slots
    AS (SELECT reservation_time AS grp, * FROM (${last_slot_changes}) WHERE op <> 'D')
SELECT reservation_time, ${hour_label} AS hour, slots, avg_occupancy, sold_out_rate,
    preference_score
FROM (SELECT grp AS reservation_time, * FROM (${demand_measures}))
