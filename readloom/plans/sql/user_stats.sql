SELECT user_id, user_name,
       (SELECT count(*) FROM posts p WHERE p.user_id = u.user_id AND kind = 'review')
           AS total_reviews,
       (SELECT count(*) FROM posts p WHERE p.user_id = u.user_id AND kind = 'discussion')
           AS total_discussions,
       (SELECT count(*) FROM posts p WHERE p.user_id = u.user_id) AS total_posts,
       (SELECT count(*) FROM (${_memberships}) m WHERE m.user_id = u.user_id) AS total_groups
FROM users u
