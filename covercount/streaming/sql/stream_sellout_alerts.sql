SELECT change_id, slot_id, if(is_full, 'sold_out', 'reopened') AS alert, changed_at,
    remaining_capacity
FROM (${slot_states})
WHERE (is_full AND NOT was_full) OR (was_full AND op <> 'D' AND status = 'AVAILABLE')
