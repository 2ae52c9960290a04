WITH RECURSIVE edges AS (${_follow_edges}), friends AS (
    SELECT follower_id, followed_id FROM edges
    INTERSECT
    SELECT followed_id, follower_id FROM edges
), circles (user_id, circle_id) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM users
    UNION ALL (
        SELECT known.user_id, min(changed.circle_id)
        FROM circles changed
        JOIN friends ON follower_id = changed.user_id
        JOIN recurring.circles known ON known.user_id = followed_id
        WHERE changed.circle_id < known.circle_id
        GROUP BY known.user_id
    )
)
SELECT user_id, circle_id, count(*) OVER (PARTITION BY circle_id) AS circle_size FROM circles
