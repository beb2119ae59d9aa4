top_age_group || ' 고객의 방문이 가장 많고, '
    || CASE
        WHEN abs(female_ratio - male_ratio) < 1 THEN '남녀 고객이 고르게 방문하고 있어요.'
        WHEN female_ratio > male_ratio THEN '여성 고객 비율이 높은 편이에요.'
        ELSE '남성 고객 비율이 높은 편이에요.'
    END || ' '
    || coalesce('가장 많은 예약은 ' || modal_party_size || '인 방문이에요.',
        '다양한 인원대로 방문하고 있어요.')
