-- DuckDB has no primary-strength collation. Folding case, accents, the sharp s, wide spaces and
-- the full-width characters below stands in for it.
WITH texts AS (
    SELECT DISTINCT unnest([age_group, gender]) AS raw FROM users
    UNION SELECT status FROM reservations
    UNION SELECT status FROM reservation_slots
), folded AS (
    SELECT raw, replace(strip_accents(lower(translate(
        raw, '０１２３４５６７８９ＦＭ' || chr(160) || chr(12288), '0123456789FM  '))), 'ß', 'ss')
            AS key
    FROM texts
), audiences AS (
    SELECT 0 AS audience, '2025-07-01 00:00:00' AS generated_at
), audience_slots AS (
    SELECT 0 AS audience, s.* REPLACE (upper(key) AS status)
    FROM reservation_slots s LEFT JOIN folded ON raw = s.status
), audience_reservations AS (
    SELECT 0 AS audience, r.* REPLACE (upper(key) AS status)
    FROM reservations r LEFT JOIN folded ON raw = r.status
), audience_users AS (
    SELECT 0 AS audience, min(a.raw) OVER (PARTITION BY a.key) AS age_group,
        min(g.raw) OVER (PARTITION BY g.key) AS gender
    FROM users u LEFT JOIN folded a ON a.raw = u.age_group LEFT JOIN folded g ON g.raw = u.gender
)
SELECT * EXCLUDE (audience) FROM (${report_rows})
