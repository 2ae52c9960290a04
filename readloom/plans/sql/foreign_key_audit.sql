SELECT foreign_key, count(pointer) AS checked, count(pointer) FILTER (NOT found) AS orphans,
       count(DISTINCT pointer) FILTER (NOT found) AS missing_keys
FROM (
    SELECT unnest([
        'bookcases.user_id', 'enrollments.user_id', 'posts.user_id', 'poll_votes.user_id',
        'purchases.user_id', 'follows.follower_id', 'follows.followed_id',
        'shelf_entries.isbn', 'posts.isbn', 'users.authored_isbns', 'purchases.line_items',
        'users.group_ids', 'posts.group_ids', 'challenges.group_id',
        'shelf_entries.bookcase_id', 'enrollments.challenge_id', 'poll_votes.post_id'
    ]) AS foreign_key
)
LEFT JOIN (${_foreign_key_values}) USING (foreign_key)
GROUP BY foreign_key
