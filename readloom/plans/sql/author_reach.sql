WITH written AS (${_author_books}), audience AS (
    SELECT DISTINCT w.user_id AS author_id, r.user_id AS reader_id
    FROM written w
    JOIN (${_read_books}) r USING (isbn)
)
SELECT user_id,
       (SELECT count(*) FROM written w WHERE w.user_id = u.user_id) AS total_books,
       (SELECT count(*) FROM audience WHERE author_id = u.user_id) AS readers,
       (SELECT count(DISTINCT follower_id) FROM follows WHERE followed_id = u.user_id) AS followers,
       (SELECT count(DISTINCT follower_id)
        FROM follows
        JOIN audience ON author_id = followed_id AND reader_id = follower_id
        WHERE followed_id = u.user_id) AS following_readers
FROM users u
WHERE is_author
