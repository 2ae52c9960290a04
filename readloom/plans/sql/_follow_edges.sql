SELECT DISTINCT follower_id, followed_id
FROM follows
WHERE follower_id <> followed_id
  AND follower_id IN (SELECT user_id FROM users)
  AND followed_id IN (SELECT user_id FROM users)
