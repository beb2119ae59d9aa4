WITH RECURSIVE holders AS (SELECT user_id, unnest(contact_keys) AS token FROM users),
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM holders a JOIN holders b USING (token)
    WHERE token <> ''
), reach(user_id, reached) AS (
    SELECT user_id, user_id FROM users
    UNION
    SELECT reach.user_id, other FROM reach JOIN links ON links.user_id = reached
)
SELECT user_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
