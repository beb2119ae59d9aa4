WITH changes AS (
    SELECT 'reservations' AS source_table, reservation_id AS row_id, op, changed_at, change_id,
        to_json(c) AS fed
    FROM reservation_changes c
    UNION ALL
    SELECT 'reservation_slots', slot_id, op, changed_at, change_id, to_json(c) FROM slot_changes c
), replayed AS (
    SELECT *, bool_or(op = 'I') OVER (PARTITION BY source_table, row_id) AS has_insert
    FROM changes WHERE changed_at < '2025-07-01'
    QUALIFY row_number()
        OVER (PARTITION BY source_table, row_id ORDER BY changed_at DESC, change_id DESC) = 1
), extracted(source_table, row_id, kept, created_at, updated_at) AS (
    SELECT 'reservations', reservation_id, to_json(r), created_at, updated_at FROM reservations r
    UNION ALL
    SELECT 'reservation_slots', slot_id, to_json(s), created_at, updated_at FROM reservation_slots s
), compared AS (
    SELECT *, array_to_string(
        [name FOR name IN json_keys(kept) IF name <> 'updated_at'
            AND (kept -> name) <> (fed -> name)],
        ', '
    ) AS names
    FROM replayed FULL JOIN extracted USING (source_table, row_id)
)
SELECT source_table, row_id,
    CASE WHEN op = 'D' THEN if(kept IS NULL, NULL, 'lost_insert')
        WHEN kept IS NULL THEN 'lost_delete'
        WHEN has_insert IS NOT TRUE AND created_at >= '2025-05-15' AND created_at < '2025-07-01'
            THEN 'lost_insert'
        WHEN op IS NULL AND updated_at >= '2025-05-15' AND updated_at < '2025-07-01'
            OR op IS NOT NULL AND names <> '' THEN 'lost_update' END AS problem,
    if(problem = 'lost_update' AND op IS NOT NULL, names, NULL) AS differing_columns
FROM compared WHERE problem IS NOT NULL
