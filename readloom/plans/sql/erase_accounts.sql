WITH gone AS (
    SELECT user_id FROM users JOIN (${_owned_entries}) USING (user_id)
    WHERE NOT is_author GROUP BY user_id HAVING max(added_on) < DATE '2022-07-01'
), their_bookcases AS (
    SELECT bookcase_id FROM bookcases WHERE user_id IN (FROM gone)
), their_posts AS (
    SELECT post_id FROM posts WHERE user_id IN (FROM gone)
), fates(table_name, goes, loses_owner) AS (
    SELECT 'users', user_id IN (FROM gone), false FROM users
    UNION ALL SELECT 'bookcases', user_id IN (FROM gone), false FROM bookcases
    UNION ALL SELECT 'shelf_entries', bookcase_id IN (FROM their_bookcases), false FROM shelf_entries
    UNION ALL SELECT 'shelf_changes',
        bookcase_id IN (FROM their_bookcases) OR old_bookcase_id IN (FROM their_bookcases), false
        FROM shelf_changes
    UNION ALL SELECT 'enrollments', user_id IN (FROM gone), false FROM enrollments
    UNION ALL SELECT 'posts', user_id IN (FROM gone), false FROM posts
    UNION ALL SELECT 'poll_votes', post_id IN (FROM their_posts), user_id IN (FROM gone) FROM poll_votes
    UNION ALL SELECT 'follows', follower_id IN (FROM gone) OR followed_id IN (FROM gone), false FROM follows
    UNION ALL SELECT 'purchases', false, user_id IN (FROM gone) FROM purchases
), names AS (
    SELECT unnest(['users', 'bookcases', 'shelf_entries', 'shelf_changes', 'enrollments', 'posts',
                   'poll_votes', 'follows', 'purchases']) AS table_name
)
SELECT n.table_name,
       count(*) FILTER (goes) AS removed,
       count(*) FILTER (goes IS NOT TRUE AND loses_owner) AS anonymized,
       count(f.table_name) FILTER (goes IS NOT TRUE AND loses_owner IS NOT TRUE) AS unchanged
FROM names n LEFT JOIN fates f ON f.table_name = n.table_name
GROUP BY n.table_name
