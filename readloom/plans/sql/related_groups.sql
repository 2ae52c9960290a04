WITH sized AS (
    SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS members
    FROM (${_memberships})
    JOIN reader_groups USING (group_id)
), pairs AS (
    SELECT a.group_id, b.group_id AS other_group_id, count(*) AS shared_members,
           shared_members / (a.members + b.members - shared_members) AS similarity
    FROM sized a
    JOIN sized b ON a.user_id = b.user_id AND a.group_id <> b.group_id
    GROUP BY a.group_id, b.group_id, a.members, b.members
    HAVING shared_members >= 3
)
SELECT group_id,
       row_number() OVER (PARTITION BY group_id ORDER BY similarity DESC, other_group_id)::INT
           AS place,
       other_group_id, shared_members, similarity
FROM pairs
QUALIFY place <= 5
