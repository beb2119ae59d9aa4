-- The flat documents of `audiences(audience, generated_at)`, from the relations `audience_slots`,
-- `audience_reservations` and `audience_users`, which each have an `audience` column.
WITH grouped_slots AS (
    SELECT {'audience': audience, 'section': 'time_slot', 'key': reservation_time::BIGINT} AS grp, *
    FROM audience_slots
    UNION ALL
    SELECT {'audience': audience, 'section': 'day_slot', 'key': isodow(reservation_date)}, *
    FROM audience_slots
), demand AS (
    SELECT grp.audience, grp.section,
        row_number() OVER (PARTITION BY grp.audience, grp.section ORDER BY grp.key NULLS FIRST)
            AS position,
        if(grp.section = 'time_slot', ${hour_label}, substr('월화수목금토일', grp.key, 1)) AS label,
        avg_occupancy, sold_out_rate, preference_score
    FROM (SELECT grp.key AS reservation_time, * FROM (${demand_measures}))
), booked AS (
    SELECT * FROM audience_reservations WHERE status = 'SUCCESS'
), months AS (
    SELECT audience, strftime(reservation_date, '%Y-%m') AS label,
        sum(coalesce(party_size, 0)) AS visitors
    FROM booked GROUP BY ALL
), parties AS (
    SELECT audience, coalesce(party_size, 0) AS size, n,
        sum(n) OVER (PARTITION BY audience) AS total,
        row_number() OVER (PARTITION BY audience ORDER BY n DESC, coalesce(party_size, 0))
            AS position
    FROM (SELECT audience, party_size, count(*) AS n FROM booked GROUP BY ALL)
), spellings AS (
    SELECT audience, 'age_group' AS section, ${age_label} AS label, n
    FROM (SELECT audience, age_group, count(*) AS n FROM audience_users GROUP BY ALL)
    UNION ALL
    SELECT audience, 'gender', ${gender_label}, n
    FROM (SELECT audience, gender, count(*) AS n FROM audience_users GROUP BY ALL)
), shares AS (
    SELECT audience, section, label, sum((2000 * n + total) // (2 * total)) / 10 AS ratio
    FROM (SELECT *, sum(n) OVER (PARTITION BY audience, section) AS total FROM spellings)
    GROUP BY ALL
), facts AS (
    SELECT audience, generated_at, modal_party_size, coalesce(top_age, '고객') AS top_age_group,
        coalesce(female, 0) AS female_ratio, coalesce(male, 0) AS male_ratio,
        coalesce(sign(total) * ((20 * abs(total) + n) // (2 * n)), 0) / 10 AS mean_size
    FROM audiences
    LEFT JOIN (
        SELECT audience,
            first(label ORDER BY ratio DESC, label) FILTER (section = 'age_group') AS top_age,
            max(ratio) FILTER (section = 'gender' AND label = '여성') AS female,
            max(ratio) FILTER (section = 'gender' AND label = '남성') AS male
        FROM shares GROUP BY audience
    ) USING (audience)
    LEFT JOIN (SELECT audience, size AS modal_party_size FROM parties WHERE position = 1)
        USING (audience)
    LEFT JOIN (
        SELECT audience, sum(party_size) AS total, count(party_size) AS n FROM booked GROUP BY ALL
    ) USING (audience)
), figures(audience, section, position, label, metric, value) AS (
    SELECT audience, section, position, label,
        unnest(['avg_occupancy', 'sold_out_rate', 'preference_score']),
        unnest([avg_occupancy, sold_out_rate, preference_score])
    FROM demand
    UNION ALL
    SELECT audience, 'monthly',
        row_number() OVER (PARTITION BY audience ORDER BY label NULLS FIRST),
        label, 'total_visitors', visitors
    FROM months
    UNION ALL
    SELECT audience, section, row_number() OVER (PARTITION BY audience, section ORDER BY label),
        label, 'ratio', ratio
    FROM shares
    UNION ALL
    SELECT audience, 'party_size_distribution', position, size::VARCHAR,
        unnest(['count', 'ratio']), unnest([n, ((2000 * n + total) // (2 * total)) / 10])
    FROM parties
    UNION ALL
    SELECT audience, 'generated_at', 1, generated_at, 'generated_at', NULL FROM facts
    UNION ALL
    SELECT audience, 'avg_party_size', 1, NULL, 'avg_party_size', mean_size FROM facts
    UNION ALL
    SELECT audience, 'insight', 1, ${insight_text}, 'insight', NULL FROM facts
)
SELECT * REPLACE (position::INTEGER AS position, value::DOUBLE AS value) FROM figures
