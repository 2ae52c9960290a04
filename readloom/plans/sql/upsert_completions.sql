SELECT challenge_id, user_id, if(qualifies, books_read, recorded_books) AS books_read,
       CASE
           WHEN NOT qualifies THEN 'kept'
           WHEN recorded_books IS NULL THEN 'inserted'
           ELSE 'updated'
       END AS action
FROM (${_enrollment_counts})
WHERE qualifies OR recorded_books IS NOT NULL
