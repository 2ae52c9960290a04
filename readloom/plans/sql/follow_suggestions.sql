WITH edges AS (${_follow_edges})
SELECT a.follower_id AS user_id,
       row_number() OVER (PARTITION BY a.follower_id ORDER BY count(*) DESC, b.followed_id)::INT
           AS place,
       b.followed_id AS suggested_id, count(*) AS connections
FROM edges a
JOIN edges b ON a.followed_id = b.follower_id AND a.follower_id <> b.followed_id
ANTI JOIN edges known ON known.follower_id = a.follower_id AND known.followed_id = b.followed_id
GROUP BY a.follower_id, b.followed_id
QUALIFY place <= 5
