CASE
    WHEN gender IS NULL THEN 'NONE'
    WHEN ${gender_spelling} IN ('M', 'MALE', '남', '남성') THEN '남성'
    WHEN ${gender_spelling} IN ('F', 'FEMALE', '여', '여성') THEN '여성'
    ELSE ${gender_spelling}
END
