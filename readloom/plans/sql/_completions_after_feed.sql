SELECT challenge_id, user_id,
       coalesce(arg_max(r.books_read, r.batch_no), n.recorded_books) AS books_read
FROM enrollments n
LEFT JOIN (${_qualifying_recounts}) r USING (challenge_id, user_id)
WHERE r.books_read IS NOT NULL OR n.recorded_books IS NOT NULL
GROUP BY challenge_id, user_id, n.recorded_books
