WITH RECURSIVE records AS MATERIALIZED (
    -- Each row of each relation, with the name by which others refer to it and the names it refers to.
    SELECT row_number() OVER () AS id, * FROM (
        SELECT 'users' AS relation, 'user ' || user_id AS name, []::VARCHAR[] AS targets FROM users
        UNION ALL SELECT 'authors', 'author ' || user_id, ['user ' || user_id] FROM users WHERE is_author
        UNION ALL SELECT 'books', 'book ' || isbn, [] FROM books
        UNION ALL SELECT DISTINCT 'genres', 'genre ' || genre, [] FROM (${_book_genres})
        UNION ALL SELECT 'book_genres', NULL, ['book ' || isbn, 'genre ' || genre] FROM (${_book_genres})
        UNION ALL SELECT 'author_books', NULL, ['author ' || user_id, 'book ' || isbn] FROM (${_author_books})
        UNION ALL SELECT 'bookcases', 'bookcase ' || bookcase_id, ['user ' || user_id] FROM bookcases
        UNION ALL SELECT 'shelf_entries', NULL, ['bookcase ' || bookcase_id, 'book ' || isbn] FROM shelf_entries
        UNION ALL SELECT 'reader_groups', 'group ' || group_id, [] FROM reader_groups
        UNION ALL SELECT 'memberships', NULL, ['user ' || user_id, 'group ' || group_id] FROM (${_memberships})
        UNION ALL SELECT 'posts', 'post ' || post_id, ['user ' || user_id] FROM posts
        UNION ALL SELECT 'post_groups', NULL, ['post ' || post_id, 'group ' || group_id] FROM (${_post_groups})
        UNION ALL SELECT 'reviews', NULL, ['post ' || post_id, 'book ' || isbn] FROM posts WHERE kind = 'review'
        UNION ALL SELECT 'discussions', NULL, ['post ' || post_id] FROM posts WHERE kind = 'discussion'
        UNION ALL SELECT 'polls', 'poll ' || post_id, ['post ' || post_id] FROM posts WHERE kind = 'poll'
        UNION ALL SELECT DISTINCT 'poll_options', 'option ' || option_id, ['poll ' || post_id] FROM poll_votes
        UNION ALL SELECT DISTINCT 'votes', NULL, ['user ' || user_id, 'option ' || option_id]
            FROM poll_votes WHERE user_id IS NOT NULL
        UNION ALL SELECT DISTINCT 'follows', NULL, ['user ' || follower_id, 'user ' || followed_id] FROM follows
        UNION ALL SELECT 'purchases', 'purchase ' || purchase_id, ['user ' || user_id] FROM purchases
        UNION ALL SELECT DISTINCT 'purchase_items', NULL, ['purchase ' || purchase_id, 'book ' || isbn]
            FROM (${_purchase_lines}) WHERE isbn IS NOT NULL
        UNION ALL SELECT 'challenges', 'challenge ' || challenge_id, ['group ' || group_id] FROM challenges
        UNION ALL SELECT 'enrollments', 'enrollment ' || challenge_id || ' ' || user_id,
            ['challenge ' || challenge_id, 'user ' || user_id] FROM enrollments
        UNION ALL SELECT 'completions', NULL, ['enrollment ' || challenge_id || ' ' || user_id]
            FROM enrollments WHERE recorded_books IS NOT NULL
    )
), links AS (
    SELECT id, unnest(targets) AS target FROM records
), orphans AS (
    SELECT DISTINCT id FROM links ANTI JOIN records ON target = name WHERE target IS NOT NULL
), sweeps(id, sweep) AS (
    -- Each sweep keeps the rows all of whose targets the sweep before kept. No chain is longer.
    SELECT id, 0 FROM records
    UNION ALL
    SELECT id, sweep + 1 FROM sweeps
    WHERE sweep < 5 AND id NOT IN (
        SELECT l.id FROM links l
        ANTI JOIN (SELECT name FROM sweeps JOIN records USING (id)) ON target = name
        WHERE target IS NOT NULL)
)
SELECT relation, count(k.id) AS kept, count(o.id) AS orphaned,
       count(r.id) - count(k.id) - count(o.id) AS cascaded
FROM (${load_platform_tables})
LEFT JOIN records r USING (relation)
LEFT JOIN (SELECT id FROM sweeps WHERE sweep = 5) k ON k.id = r.id
LEFT JOIN orphans o ON o.id = r.id
GROUP BY relation
