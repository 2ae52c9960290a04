WITH feed AS (${_changes})
SELECT challenge_id, user_id, r.batch_no, r.books_read
FROM (${_qualifying_recounts}) r
JOIN enrollments n USING (challenge_id, user_id)
WHERE n.recorded_books IS NULL
QUALIFY r.batch_no = min(r.batch_no) OVER (PARTITION BY challenge_id, user_id)
