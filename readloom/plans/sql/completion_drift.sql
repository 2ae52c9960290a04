SELECT challenge_id, user_id, recorded_books, books_read,
       CASE
           WHEN qualifies AND recorded_books IS NULL THEN 'missing'
           WHEN qualifies AND recorded_books <> books_read THEN 'stale'
           WHEN NOT qualifies AND recorded_books IS NOT NULL THEN 'unearned'
       END AS finding
FROM (${_enrollment_counts})
WHERE finding IS NOT NULL
