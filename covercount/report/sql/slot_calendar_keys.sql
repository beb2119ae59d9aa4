SELECT slot_id, ${hour_label} AS hour, strftime(reservation_date, '%Y-%m') AS month,
    dayname(reservation_date) AS weekday_name,
    (dayofweek(reservation_date) + 1)::INTEGER AS weekday_number,
    substr('월화수목금토일', isodow(reservation_date), 1) AS weekday,
    reservation_date + to_seconds(reservation_time) AS starts_at
FROM reservation_slots
