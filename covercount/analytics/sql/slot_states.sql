-- Each change of a slot once, with whether it and the change before it left the slot sold out.
SELECT *, coalesce(lag(is_full) OVER (PARTITION BY slot_id ORDER BY changed_at, change_id), false)
    AS was_full
FROM (SELECT DISTINCT *, op <> 'D' AND coalesce(status = 'SOLD_OUT', false) AS is_full
    FROM slot_changes)
