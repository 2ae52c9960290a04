WITH feed AS (${_changes}), recounts AS (${_qualifying_recounts})
SELECT r.*,
       coalesce(
           (SELECT arg_max(e.books_read, e.batch_no) FROM recounts e
            WHERE e.challenge_id = r.challenge_id AND e.user_id = r.user_id
              AND e.batch_no < r.batch_no),
           recorded_books
       ) AS replaced_books
FROM recounts r
JOIN enrollments USING (challenge_id, user_id)
