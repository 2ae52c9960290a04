WITH keyed AS (
    SELECT 'users' AS table_name, [user_id::VARCHAR] AS parts FROM users
    UNION ALL SELECT 'books', [isbn] FROM books
    UNION ALL SELECT 'bookcases', [bookcase_id::VARCHAR] FROM bookcases
    UNION ALL SELECT 'shelf_entries', [bookcase_id::VARCHAR, isbn, shelf] FROM shelf_entries
    UNION ALL SELECT 'challenges', [challenge_id::VARCHAR] FROM challenges
    UNION ALL SELECT 'enrollments', [challenge_id::VARCHAR, user_id::VARCHAR] FROM enrollments
    UNION ALL SELECT 'reader_groups', [group_id] FROM reader_groups
    UNION ALL SELECT 'posts', [post_id::VARCHAR] FROM posts
    UNION ALL SELECT 'purchases', [purchase_id::VARCHAR] FROM purchases
), per_key AS (
    SELECT table_name, list_count(parts) < len(parts) AS has_null, count(*) AS copies
    FROM keyed
    GROUP BY table_name, parts
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS checked,
       coalesce(sum(copies) FILTER (has_null), 0)::BIGINT AS null_keys,
       count(*) FILTER (NOT has_null AND copies > 1) AS repeated_keys
FROM (
    SELECT unnest([
        'users', 'books', 'bookcases', 'shelf_entries', 'challenges', 'enrollments',
        'reader_groups', 'posts', 'purchases'
    ]) AS table_name
)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
