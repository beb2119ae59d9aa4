SELECT reservation_time, slots, sorted[(slots + 9) // 10] AS p10, sorted[(slots + 1) // 2] AS p50,
    sorted[(9 * slots + 9) // 10] AS p90, len([m FOR m IN sorted IF m < 540]) AS fast_slots
FROM (
    SELECT reservation_time, count(*) AS slots,
        list_sort(list(date_sub('minute', created_at, updated_at))) AS sorted
    FROM reservation_slots
    WHERE status = 'SOLD_OUT' AND created_at IS NOT NULL AND updated_at IS NOT NULL GROUP BY ALL
)
