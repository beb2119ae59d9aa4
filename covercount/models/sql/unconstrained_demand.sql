WITH parties AS (
    SELECT slot_id, sum(if(status = 'SUCCESS', party_size, 0)) AS booked,
        if(booked > 0, booked, max(party_size)) AS asked
    FROM reservations WHERE status IN ('SUCCESS', 'FAILED') AND party_size > 0
    GROUP BY slot_id, coalesce('user ' || user_id, 'try ' || reservation_id)
), demands AS (
    SELECT slot_id, venue_id, isodow(reservation_date)::INTEGER AS weekday, reservation_time,
        status, max_capacity, coalesce(sum(booked), 0) AS seats,
        (greatest(coalesce(sum(booked), 0), max(if(status = 'SOLD_OUT',
            max_capacity::BIGINT - least(remaining_capacity, 0), 0)))
            + coalesce(sum(asked - booked), 0))::BIGINT AS demand
    FROM reservation_slots LEFT JOIN parties USING (slot_id)
    WHERE reservation_date < '2025-07-01' AND max_capacity > 0 AND status IS DISTINCT FROM 'CLOSED'
        AND venue_id IS NOT NULL AND reservation_time IS NOT NULL
    GROUP BY ALL
)
SELECT venue_id, weekday, reservation_time, count(*) AS slots,
    count(*) FILTER (status = 'SOLD_OUT') AS sold_out_slots, avg(max_capacity) AS avg_capacity,
    avg(seats) AS avg_booked, avg(demand) AS avg_demand,
    avg(demand) FILTER (status = 'SOLD_OUT') AS sold_out_demand,
    list_sort(list(demand))[(9 * count(*) + 9) // 10] AS suggested_capacity
FROM demands GROUP BY venue_id, weekday, reservation_time
