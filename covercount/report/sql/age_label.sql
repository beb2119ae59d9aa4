CASE
    WHEN age_group IS NULL THEN 'None'
    WHEN regexp_extract(age_group, '\p{Nd}\p{Nd}') LIKE '%0'
        THEN regexp_extract(age_group, '\p{Nd}\p{Nd}') || '대'
    ELSE regexp_replace(age_group, '\A${white_space}|${white_space}\z', '', 'g')
END
