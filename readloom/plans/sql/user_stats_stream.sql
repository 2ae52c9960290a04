SELECT user_id, count(DISTINCT post_id) AS total_posts,
       count(DISTINCT post_id) FILTER (kind = 'review') AS total_reviews,
       count(DISTINCT post_id) FILTER (kind = 'discussion') AS total_discussions,
       count(DISTINCT group_id) AS groups_posted_in
FROM posts
LEFT JOIN (${_post_groups}) USING (post_id)
WHERE user_id IN (SELECT user_id FROM users)
GROUP BY user_id
