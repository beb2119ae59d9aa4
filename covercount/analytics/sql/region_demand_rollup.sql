WITH per_venue AS (
    SELECT region, category,
        (SELECT count(*) FROM reservation_slots WHERE venue_id = v.venue_id) AS n,
        (SELECT coalesce(sum(max_capacity), 0) FROM reservation_slots
            WHERE venue_id = v.venue_id AND max_capacity > 0) AS offered,
        (SELECT coalesce(sum(party_size), 0) FROM reservations
            WHERE venue_id = v.venue_id AND party_size > 0 AND status = 'SUCCESS') AS booked,
        (SELECT coalesce(sum(party_size), 0) FROM reservations
            WHERE venue_id = v.venue_id AND party_size > 0 AND status = 'FAILED') AS refused
    FROM venues v
)
SELECT CASE grouping(region, category) WHEN 0 THEN 'category' WHEN 1 THEN 'region' ELSE 'total' END
        AS level,
    region, category, count(*) AS venue_count, sum(n)::BIGINT AS slots,
        sum(offered)::BIGINT AS seats,
    sum(booked)::BIGINT AS visitors, sum(refused)::BIGINT AS turned_away,
    100 * sum(booked) / nullif(sum(offered), 0) AS fill_rate
FROM per_venue GROUP BY ROLLUP (region, category) HAVING count(*) > 0
