WITH entries AS (SELECT * FROM (${_owned_entries}) LEFT JOIN books USING (isbn))
SELECT user_id, user_name,
       (SELECT count(*) FROM bookcases WHERE user_id = u.user_id) AS total_bookcases,
       (SELECT count(*) FROM entries WHERE user_id = u.user_id) AS total_entries,
       (SELECT count(title) FROM entries WHERE user_id = u.user_id) AS titled_entries,
       (SELECT max(added_on) FROM entries WHERE user_id = u.user_id) AS last_added_on,
       (SELECT count(*) FROM posts WHERE user_id = u.user_id) AS total_posts,
       (SELECT count(*) FROM purchases WHERE user_id = u.user_id) AS total_purchases,
       (SELECT coalesce(sum(len(line_items)), 0)::BIGINT FROM purchases WHERE user_id = u.user_id)
           AS total_lines,
       (SELECT count(*) FROM enrollments WHERE user_id = u.user_id) AS total_enrollments,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM poll_votes) WHERE user_id = u.user_id)
           AS total_votes,
       (SELECT count(DISTINCT followed_id) FROM follows WHERE follower_id = u.user_id)
           AS total_followed
FROM users u
