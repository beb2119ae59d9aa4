SELECT
    (SELECT coalesce(list(a ORDER BY a.age_group), []) FROM (${age_distribution}) a) AS age_group,
    (SELECT coalesce(list(g ORDER BY g.gender), []) FROM (${gender_distribution}) g) AS gender,
    (SELECT coalesce(list(struct_pack(party_size, "count", ratio) ORDER BY position), [])
        FROM (${party_size_distribution})) AS party_size_distribution,
    (${avg_party_size}) AS avg_party_size,
    (SELECT i.insight FROM (${customer_insight}) i) AS insight
