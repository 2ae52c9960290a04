WITH owned AS (${_owned_entries}), candidates AS (
    SELECT follower_id AS user_id, isbn, count(DISTINCT followed_id) AS fans
    FROM follows
    JOIN owned ON owned.user_id = followed_id AND shelf = 'Favoritos'
    GROUP BY follower_id, isbn
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY fans DESC, isbn)::INT AS place,
       isbn, fans
FROM candidates
ANTI JOIN owned USING (user_id, isbn)
QUALIFY place <= 5
