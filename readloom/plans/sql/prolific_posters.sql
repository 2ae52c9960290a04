SELECT user_name,
       sum(greatest(len(list_distinct(p.group_ids)), 1))::BIGINT AS total_posts,
       len(list_distinct(flatten(list(coalesce(p.group_ids, []))))) AS groups_posted_in
FROM posts p
JOIN users USING (user_id)
GROUP BY user_id, user_name
HAVING total_posts > 2
