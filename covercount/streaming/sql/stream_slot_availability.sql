WITH applied AS (
    SELECT c.* FROM (${last_slot_changes}) c LEFT JOIN reservation_slots s USING (slot_id)
    WHERE coalesce(s.updated_at <= c.changed_at, true)
)
SELECT * FROM reservation_slots ANTI JOIN applied USING (slot_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, op, changed_at, received_at) FROM applied WHERE op <> 'D'
