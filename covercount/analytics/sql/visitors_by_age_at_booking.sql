WITH aged AS (
    SELECT reservation_date, party_size, version,
        if(version IS NULL, u.age_group, h.age_group) AS age_group
    FROM reservations r
    LEFT JOIN users u ON u.user_id = r.user_id
    LEFT JOIN (${profile_history}) h ON h.user_id = r.user_id
        AND valid_from <= r.created_at AND r.created_at < coalesce(valid_to, TIMESTAMP 'infinity')
    WHERE status = 'SUCCESS'
)
SELECT strftime(reservation_date, '%Y-%m') AS month, label AS age_group, count(*) AS bookings,
    coalesce(sum(party_size), 0)::BIGINT AS visitors, count(version) AS from_history
FROM (SELECT *, ${age_label} AS label FROM aged) GROUP BY 1, 2
