WITH ages AS (${age_distribution}),
genders AS (${gender_distribution}),
parties AS (${party_size_distribution})
SELECT *, ${insight_text} AS insight
FROM (
    SELECT
        coalesce((SELECT age_group FROM ages ORDER BY ratio DESC, age_group LIMIT 1), '고객')
            AS top_age_group,
        coalesce((SELECT ratio FROM genders WHERE gender = '여성'), 0) AS female_ratio,
        coalesce((SELECT ratio FROM genders WHERE gender = '남성'), 0) AS male_ratio,
        (SELECT party_size FROM parties WHERE position = 1) AS modal_party_size
)
