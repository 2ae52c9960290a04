SELECT user_id, s.user_name, email, total_groups
FROM (${user_stats}) s
JOIN users USING (user_id)
WHERE total_groups > 0 AND total_posts = 0
