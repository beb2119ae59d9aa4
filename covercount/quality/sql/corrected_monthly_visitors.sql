WITH marked AS (
    SELECT *, coalesce(user_id IS NOT NULL AND slot_id IS NOT NULL
        AND created_at <= lag(created_at) OVER form + INTERVAL 60 SECONDS, false) AS is_repeat
    FROM reservations WHERE strip_accents(upper(trim(status))) = 'SUCCESS'
    WINDOW form AS (PARTITION BY user_id, slot_id, party_size ORDER BY created_at, reservation_id)
)
SELECT strftime(reservation_date, '%Y-%m') AS month,
    coalesce(sum(party_size) FILTER (status = 'SUCCESS'), 0)::BIGINT AS published,
    coalesce(-sum(party_size) FILTER (is_repeat AND party_size > 0), 0)::BIGINT AS double_submits,
    coalesce(-sum(party_size) FILTER (status = 'SUCCESS' AND party_size < 0), 0)::BIGINT
        AS negative_sizes,
    coalesce(sum(party_size) FILTER (status <> 'SUCCESS' AND party_size > 0), 0)::BIGINT
        AS misspelt_status,
    coalesce(sum(party_size) FILTER (NOT is_repeat AND party_size > 0), 0)::BIGINT AS corrected
FROM marked GROUP BY month
