-- The measures for each `grp` of a relation `grouped_slots`. Occupancy is summed in units of 1e-20.
SELECT *, ${preference_score} AS preference_score
FROM (
    SELECT grp, slots,
        coalesce(sign(occupancy) * ((abs(occupancy) + 5000000000000000010)
            // 10000000000000000000), 0) / 10 AS avg_occupancy,
        ((2000 * sold_out + slots) // (2 * slots)) / 10 AS sold_out_rate,
        ((2000 * spare + 540 * slots) // (1080 * slots)) / 10 AS speed_score
    FROM (
        SELECT grp, count(*) AS slots,
            sum(taken * 10000000000000000000000 // max_capacity) // count(taken) AS occupancy,
            count(*) FILTER (status = 'SOLD_OUT') AS sold_out,
            coalesce(sum(greatest(540 - date_sub('minute', created_at, updated_at), 0))
                FILTER (status = 'SOLD_OUT'), 0) AS spare
        FROM (
            SELECT *, if(max_capacity > 0, max_capacity::HUGEINT - remaining_capacity, NULL)
                AS taken
            FROM grouped_slots
        )
        GROUP BY grp
    )
)
