SELECT *, changed_at AS updated_at FROM slot_changes
QUALIFY row_number() OVER (PARTITION BY slot_id ORDER BY changed_at DESC, change_id DESC) = 1
