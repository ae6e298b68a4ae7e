WITH RECURSIVE links AS (
    SELECT old_number AS a, new_number AS b FROM key_changes WHERE old_number <> new_number
    UNION SELECT new_number, old_number FROM key_changes WHERE old_number <> new_number
), reached AS (
    SELECT a AS loyalty_number, a AS origin FROM links GROUP BY a HAVING a < min(b)
    UNION SELECT b, origin FROM reached JOIN links ON a = loyalty_number AND b > origin
), accounts AS (
    SELECT loyalty_number, min(origin) AS group_number,
           loyalty_number IN (SELECT loyalty_number FROM loaded_members) AS is_member,
           (SELECT coalesce(sum(distance), 0) FROM loaded_activity a
            WHERE a.loyalty_number = r.loyalty_number) AS distance
    FROM reached r GROUP BY loyalty_number
)
SELECT loyalty_number, group_number,
       count(*) OVER linked AS group_size,
       count(*) FILTER (is_member) OVER linked AS group_members,
       (sum(distance) OVER linked)::BIGINT AS group_distance
FROM accounts
WINDOW linked AS (PARTITION BY group_number)
