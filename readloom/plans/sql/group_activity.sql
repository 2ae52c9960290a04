WITH joined AS (${_memberships}), placed AS (
    SELECT group_id, user_id FROM (${_post_groups}) JOIN posts USING (post_id)
)
SELECT group_id, group_name,
       (SELECT count(*) FROM joined m WHERE m.group_id = g.group_id) AS members,
       (SELECT count(*) FROM placed p WHERE p.group_id = g.group_id) AS total_posts,
       (SELECT count(DISTINCT user_id) FROM placed p WHERE p.group_id = g.group_id) AS posters,
       (SELECT count(*) FROM joined m ANTI JOIN placed USING (group_id, user_id)
        WHERE m.group_id = g.group_id) AS silent_members,
       (SELECT count(*) FROM challenges c WHERE c.group_id = g.group_id) AS total_challenges
FROM reader_groups g
