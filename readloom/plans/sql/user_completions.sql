SELECT challenge_id, recorded_books AS books_read
FROM enrollments
WHERE user_id = 1 AND recorded_books IS NOT NULL
