WITH to_users AS (
    SELECT 'bookcases.user_id' AS foreign_key, user_id AS pointer FROM bookcases
    UNION ALL SELECT 'enrollments.user_id', user_id FROM enrollments
    UNION ALL SELECT 'posts.user_id', user_id FROM posts
    UNION ALL SELECT 'poll_votes.user_id', user_id FROM poll_votes
    UNION ALL SELECT 'purchases.user_id', user_id FROM purchases
    UNION ALL SELECT 'follows.follower_id', follower_id FROM follows
    UNION ALL SELECT 'follows.followed_id', followed_id FROM follows
), to_books AS (
    SELECT 'shelf_entries.isbn' AS foreign_key, isbn AS pointer FROM shelf_entries
    UNION ALL SELECT 'posts.isbn', isbn FROM posts
    UNION ALL SELECT 'users.authored_isbns', unnest(authored_isbns) FROM users
    UNION ALL SELECT 'purchases.line_items', isbn FROM (${_purchase_lines})
), to_groups AS (
    SELECT 'users.group_ids' AS foreign_key, unnest(group_ids) AS pointer FROM users
    UNION ALL SELECT 'posts.group_ids', unnest(group_ids) FROM posts
    UNION ALL SELECT 'challenges.group_id', group_id FROM challenges
)
SELECT foreign_key, pointer::VARCHAR AS pointer, pointer IN (SELECT user_id FROM users) AS found
FROM to_users
UNION ALL SELECT *, pointer IN (SELECT isbn FROM books) FROM to_books
UNION ALL SELECT *, pointer IN (SELECT group_id FROM reader_groups) FROM to_groups
UNION ALL SELECT 'shelf_entries.bookcase_id', bookcase_id::VARCHAR,
    bookcase_id IN (SELECT bookcase_id FROM bookcases) FROM shelf_entries
UNION ALL SELECT 'enrollments.challenge_id', challenge_id::VARCHAR,
    challenge_id IN (SELECT challenge_id FROM challenges) FROM enrollments
UNION ALL SELECT 'poll_votes.post_id', post_id::VARCHAR,
    post_id IN (SELECT post_id FROM posts) FROM poll_votes
