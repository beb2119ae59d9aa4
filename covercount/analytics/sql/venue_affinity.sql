WITH guests AS (
    SELECT venue_id, user_id, count(*) OVER (PARTITION BY venue_id) AS size FROM reservations
    WHERE status = 'SUCCESS' AND user_id IS NOT NULL GROUP BY venue_id, user_id
)
SELECT a.venue_id AS venue_a, b.venue_id AS venue_b, count(*) AS shared_guests,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM guests a JOIN guests b ON a.user_id = b.user_id AND a.venue_id < b.venue_id
GROUP BY a.venue_id, b.venue_id, a.size, b.size HAVING count(*) >= 3
