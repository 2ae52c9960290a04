SELECT 'users' AS relation, count(*) AS row_count FROM users
UNION ALL SELECT 'authors', count(*) FROM users WHERE is_author
UNION ALL SELECT 'books', count(*) FROM books
UNION ALL SELECT 'genres', count(DISTINCT genre) FROM (${_book_genres})
UNION ALL SELECT 'book_genres', count(*) FROM (${_book_genres})
UNION ALL SELECT 'author_books', count(*) FROM (${_author_books})
UNION ALL SELECT 'bookcases', count(*) FROM bookcases
UNION ALL SELECT 'shelf_entries', count(*) FROM shelf_entries
UNION ALL SELECT 'reader_groups', count(*) FROM reader_groups
UNION ALL SELECT 'memberships', count(*) FROM (${_memberships})
UNION ALL SELECT 'posts', count(*) FROM posts
UNION ALL SELECT 'post_groups', count(*) FROM (${_post_groups})
UNION ALL SELECT 'reviews', count(*) FROM posts WHERE kind = 'review'
UNION ALL SELECT 'discussions', count(*) FROM posts WHERE kind = 'discussion'
UNION ALL SELECT 'polls', count(*) FROM posts WHERE kind = 'poll'
UNION ALL SELECT 'poll_options', count(DISTINCT (option_id, post_id)) FROM poll_votes
UNION ALL SELECT 'votes', count(DISTINCT (user_id, option_id)) FROM poll_votes
    WHERE user_id IS NOT NULL
UNION ALL SELECT 'follows', count(DISTINCT (follower_id, followed_id)) FROM follows
UNION ALL SELECT 'purchases', count(*) FROM purchases
UNION ALL SELECT 'purchase_items', count(DISTINCT (purchase_id, isbn)) FROM (${_purchase_lines})
    WHERE isbn IS NOT NULL
UNION ALL SELECT 'challenges', count(*) FROM challenges
UNION ALL SELECT 'enrollments', count(*) FROM enrollments
UNION ALL SELECT 'completions', count(recorded_books) FROM enrollments
