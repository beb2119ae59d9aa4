SELECT '2025-07-01 00:00:00' AS generated_at,
    (SELECT coalesce(list(struct_pack(hour, avg_occupancy, sold_out_rate, preference_score)
        ORDER BY position), []) FROM (${time_slot_preference})) AS time_slot,
    (SELECT coalesce(list(struct_pack(weekday, avg_occupancy, sold_out_rate, preference_score)
        ORDER BY position), []) FROM (${weekday_preference})) AS day_slot,
    (SELECT coalesce(list(m ORDER BY month NULLS FIRST), []) FROM (${monthly_visitors}) m)
        AS monthly,
    (SELECT c FROM (${customer_report}) c) AS report
