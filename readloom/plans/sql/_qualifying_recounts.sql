WITH versions AS (
    SELECT * FROM (${_replayed_versions}) JOIN bookcases USING (bookcase_id) WHERE shelf = 'Lidos'
), due AS (
    SELECT DISTINCT user_id, from_batch AS batch_no FROM versions WHERE from_batch IS NOT NULL
)
SELECT n.challenge_id, n.user_id, due.batch_no, count(DISTINCT v.isbn) AS books_read
FROM due
JOIN enrollments n USING (user_id)
JOIN challenges c USING (challenge_id)
JOIN versions v ON v.user_id = n.user_id AND v.added_on BETWEEN n.start_date AND c.end_date
WHERE coalesce(v.from_batch <= due.batch_no, true) AND coalesce(v.to_batch > due.batch_no, true)
GROUP BY n.challenge_id, n.user_id, due.batch_no, c.goal
HAVING books_read >= c.goal
