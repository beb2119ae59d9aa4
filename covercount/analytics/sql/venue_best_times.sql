WITH grouped_slots AS (
    SELECT {'venue': venue_id, 'weekday': isodow(reservation_date), 'time': reservation_time}
        AS grp, *
    FROM reservation_slots
    WHERE venue_id IS NOT NULL AND reservation_date IS NOT NULL AND reservation_time IS NOT NULL
)
SELECT grp.venue AS venue_id,
    (row_number() OVER (
        PARTITION BY grp.venue ORDER BY preference_score DESC, slots DESC, grp.weekday, grp.time
    ))::INTEGER AS rank,
    grp.weekday::INTEGER AS weekday, grp.time AS reservation_time,
    slots, avg_occupancy, sold_out_rate, preference_score
FROM (${demand_measures}) WHERE slots >= 5 QUALIFY rank <= 3
