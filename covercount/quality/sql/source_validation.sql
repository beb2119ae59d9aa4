WITH slots AS (
    SELECT 'reservation_slots' AS source_table, count(*) AS total_rows,
        count(*) FILTER (reservation_date IS NULL OR reservation_time IS NULL) AS missing_schedule,
        count(*) FILTER (max_capacity IS NULL OR max_capacity < 1) AS no_capacity,
        count(*) FILTER (remaining_capacity IS NULL OR remaining_capacity < 0
            OR remaining_capacity > max_capacity) AS bad_remaining,
        count(*) FILTER (coalesce(updated_at < created_at, true)) AS bad_timestamps,
        count(*) FILTER (coalesce(status, '') NOT IN ('AVAILABLE', 'SOLD_OUT', 'CLOSED'))
            AS unknown_status,
        count(*) FILTER (EXISTS (
            FROM reservation_slots o
            WHERE o.slot_id < s.slot_id AND o.venue_id = s.venue_id
                AND o.reservation_date = s.reservation_date
                AND o.reservation_time = s.reservation_time
        )) AS repeated_slot
    FROM reservation_slots s
), bookings AS (
    SELECT 'reservations' AS source_table, count(*) AS total_rows,
        count(*) FILTER (reservation_date IS NULL) AS missing_date,
        count(*) FILTER (party_size IS NULL OR party_size < 1) AS bad_party_size,
        count(*) FILTER (coalesce(status, '') NOT IN ('SUCCESS', 'FAILED', 'CANCELLED', 'PENDING'))
            AS unknown_status
    FROM reservations
), accounts AS (
    SELECT 'users' AS source_table, count(*) AS total_rows,
        count(*) FILTER (NOT regexp_full_match(age_group, '[0-9]0대')) AS unknown_age,
        count(*) FILTER (gender NOT IN ('남성', '여성')) AS unknown_gender
    FROM (${clean_users})
)
SELECT source_table, rule, failed_rows, total_rows
FROM (
    UNPIVOT (FROM slots UNION ALL BY NAME FROM bookings UNION ALL BY NAME FROM accounts)
    ON COLUMNS(* EXCLUDE (source_table, total_rows)) INTO NAME rule VALUE failed_rows
)
