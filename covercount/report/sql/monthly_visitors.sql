SELECT strftime(reservation_date, '%Y-%m') AS month,
    sum(coalesce(party_size, 0))::BIGINT AS total_visitors
FROM reservations WHERE status = 'SUCCESS' GROUP BY ALL
