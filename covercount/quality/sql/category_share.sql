WITH counts(source_column, raw_value, row_count) AS (
    SELECT 'users.age_group', age_group, count(*) FROM users GROUP BY ALL
    UNION ALL SELECT 'users.gender', gender, count(*) FROM users GROUP BY ALL
    UNION ALL SELECT 'reservations.status', status, count(*) FROM reservations GROUP BY ALL
    UNION ALL SELECT 'reservations.channel', channel, count(*) FROM reservations GROUP BY ALL
    UNION ALL SELECT 'reservation_slots.status', status, count(*) FROM reservation_slots
    GROUP BY ALL
)
SELECT * EXCLUDE (total), ((2000 * row_count + total) // (2 * total)) / 10 AS ratio
FROM (SELECT *, sum(row_count) OVER (PARTITION BY source_column) AS total FROM counts)
