SELECT reservation_id, slot_id, seats_so_far,
    least(party_size, seats_so_far - capacity) AS seats_over
FROM (
    SELECT reservation_id, slot_id, party_size, greatest(max_capacity, 0) AS capacity,
        (sum(party_size)
            OVER (PARTITION BY slot_id ORDER BY r.created_at NULLS LAST, reservation_id))
            ::BIGINT AS seats_so_far
    FROM reservations r JOIN reservation_slots USING (slot_id)
    WHERE r.status = 'SUCCESS' AND party_size > 0 AND max_capacity IS NOT NULL
)
WHERE seats_so_far > capacity
