SELECT venue_id, days_ahead,
    sum(if(reservation_date - created_at::DATE >= days_ahead, party_size, 0))::BIGINT
        AS visitors_booked,
    visitors_booked / sum(party_size) AS share
FROM (SELECT *, unnest(range(31))::INTEGER AS days_ahead FROM reservations)
WHERE status = 'SUCCESS' AND party_size > 0 AND venue_id IS NOT NULL AND created_at IS NOT NULL
    AND reservation_date < '2025-07-01'
GROUP BY venue_id, days_ahead
