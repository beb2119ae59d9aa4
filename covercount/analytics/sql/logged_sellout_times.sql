WITH states AS (${slot_states}),
spells AS (
    SELECT slot_id, changed_at AS began, (
        SELECT min(e.changed_at) FROM states e
        WHERE e.slot_id = s.slot_id AND NOT e.is_full
            AND (e.changed_at, e.change_id) > (s.changed_at, s.change_id)
    ) AS ended
    FROM states s WHERE is_full AND NOT was_full
), openings AS (SELECT slot_id, min(changed_at) AS opened_at FROM states WHERE op = 'I'
    GROUP BY ALL)
SELECT slot_id, opened_at, min(began) AS first_sold_out_at, count(*) AS spells,
    (coalesce(sum(epoch_us(ended) - epoch_us(began)), 0) // 1000000)::BIGINT AS ended_spell_seconds,
    greatest(0, 100 * (540 - date_sub('minute', opened_at, min(began))) / 540) AS speed_score
FROM spells JOIN openings USING (slot_id) GROUP BY slot_id, opened_at
