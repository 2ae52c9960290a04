SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL SELECT 'books', count(*) FROM books
UNION ALL SELECT 'bookcases', count(*) FROM bookcases
UNION ALL SELECT 'shelf_entries', count(*) FROM shelf_entries
UNION ALL SELECT 'shelf_changes', count(*) FROM shelf_changes
UNION ALL SELECT 'challenges', count(*) FROM challenges
UNION ALL SELECT 'enrollments', count(*) FROM enrollments
UNION ALL SELECT 'reader_groups', count(*) FROM reader_groups
UNION ALL SELECT 'posts', count(*) FROM posts
UNION ALL SELECT 'poll_votes', count(*) FROM poll_votes
UNION ALL SELECT 'follows', count(*) FROM follows
UNION ALL SELECT 'purchases', count(*) FROM purchases
