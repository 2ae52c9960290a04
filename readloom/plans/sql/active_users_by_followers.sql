SELECT * EXCLUDE (user_id)
FROM (${user_stats})
JOIN (
    SELECT followed_id AS user_id, count(DISTINCT follower_id) AS followers
    FROM follows
    GROUP BY ALL
) USING (user_id)
WHERE total_posts > 1
