WITH mentions(
    source_table, row_id, user_id, reservation_date, party_size, status, free_text, counts
) AS (
    SELECT 'reservations', reservation_id, user_id, reservation_date, party_size, status,
        request_note, true
    FROM reservations
    UNION ALL
    SELECT 'reservation_changes', change_id, user_id, reservation_date, party_size, status,
        request_note, changed_at < '2025-07-01'
    FROM reservation_changes
    UNION ALL
    SELECT 'profile_updates', message_id, user_id, NULL, NULL, NULL, payload,
        saved_at < '2025-07-01'
    FROM profile_updates
), deleted(account) AS (
    SELECT user_id FROM mentions WHERE counts EXCEPT SELECT user_id FROM users
)
SELECT source_table, row_id, count(*) AS copies, if(account IS NULL, user_id, NULL) AS user_id,
    reservation_date, party_size, status, if(account IS NULL, free_text, NULL) AS free_text
FROM mentions LEFT JOIN deleted ON account = user_id
WHERE account IS NULL OR source_table <> 'profile_updates' GROUP BY ALL
