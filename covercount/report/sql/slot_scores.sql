WITH facts AS (
    SELECT slot_id, max_capacity::BIGINT AS capacity,
        if(max_capacity > 0, capacity - remaining_capacity, NULL) AS taken,
        coalesce(status = 'SOLD_OUT', false)::INTEGER AS sold_out,
        date_sub('minute', created_at, updated_at) AS elapsed_minutes,
        sold_out * greatest(540 - elapsed_minutes, 0) AS spare
    FROM reservation_slots
), rounded AS (
    SELECT *, ((2000 * taken + capacity) // (2 * capacity)) / 10 AS avg_occupancy,
        100 * sold_out AS sold_out_rate, ((2000 * spare + 540) // 1080) / 10 AS speed_score
    FROM facts
), scored AS (SELECT *, ${preference_score} AS preference_score FROM rounded)
SELECT slot_id, 100 * taken / capacity AS occupancy, sold_out, elapsed_minutes,
    100 * spare / 540 AS speed_score, preference_score
FROM scored
