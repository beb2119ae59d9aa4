WITH objects AS MATERIALIZED (
    SELECT * FROM profile_updates
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
), saves AS (
    SELECT user_id, saved_at, payload ->> 'age_group' AS age_group, payload ->> 'gender' AS gender
    FROM objects
    QUALIFY row_number() OVER (PARTITION BY user_id, saved_at ORDER BY message_id DESC) = 1
), starts AS (
    SELECT * FROM saves
    QUALIFY lag([age_group, gender]) OVER (PARTITION BY user_id ORDER BY saved_at)
        IS DISTINCT FROM [age_group, gender]
)
SELECT user_id, (row_number() OVER history)::INTEGER AS version, age_group, gender,
    saved_at AS valid_from, lead(saved_at) OVER history AS valid_to
FROM starts WINDOW history AS (PARTITION BY user_id ORDER BY saved_at)
