WITH refusals AS (
    SELECT reservation_id, slot_id, changed_at AS refused_at, party_size FROM reservation_changes
    WHERE status = 'FAILED' AND op <> 'D'
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY changed_at, change_id) = 1
), states AS (
    SELECT *, reservation_date + to_seconds(reservation_time) AS start,
        lead(changed_at, 1, 'infinity')
            OVER (PARTITION BY slot_id ORDER BY changed_at, change_id) AS replaced_at
    FROM slot_changes QUALIFY op <> 'D'
), asks AS (
    SELECT r.*, venue_id, start,
        party_size > 0 AND venue_id IS NOT NULL AND start IS NOT NULL AS is_known
    FROM refusals r LEFT JOIN states s
        ON s.slot_id = r.slot_id AND changed_at <= refused_at AND refused_at < replaced_at
)
SELECT reservation_id, a.slot_id, refused_at,
    if(is_known, count(s.slot_id) OVER (PARTITION BY reservation_id), NULL) AS alternatives,
    s.slot_id AS alternative_slot_id, date_sub('second', a.start, s.start) AS shift_seconds
FROM asks a LEFT JOIN (FROM states WHERE status = 'AVAILABLE') s
    ON s.venue_id = if(is_known, a.venue_id, NULL) AND s.slot_id <> a.slot_id
        AND changed_at <= refused_at AND refused_at < replaced_at
        AND remaining_capacity >= party_size AND s.start > refused_at
QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY abs(shift_seconds), s.slot_id) = 1
