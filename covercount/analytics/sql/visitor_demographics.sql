SELECT *, 100 * user_count / sum(user_count) OVER () AS user_ratio,
    coalesce(100 * bookings / nullif(sum(bookings) OVER (), 0), 0) AS booking_ratio
FROM (
    SELECT age_group, gender, count(DISTINCT u.user_id) AS user_count,
        count(DISTINCT r.user_id) AS guests, count(reservation_id) AS bookings,
        coalesce(sum(party_size), 0)::BIGINT AS visitors
    FROM (${clean_users}) u LEFT JOIN reservations r ON r.user_id = u.user_id AND status = 'SUCCESS'
    GROUP BY ALL
)
