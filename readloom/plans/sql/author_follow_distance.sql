WITH RECURSIVE edges AS (${_follow_edges}),
reached (user_id, hops, author_id) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id FROM users WHERE is_author
    UNION ALL (
        SELECT follower_id, min(hops) + 1, min(author_id)
        FROM reached
        JOIN edges ON followed_id = user_id
        WHERE follower_id NOT IN (SELECT user_id FROM recurring.reached)
        GROUP BY follower_id
    )
)
SELECT user_id, hops, author_id FROM users LEFT JOIN reached USING (user_id)
