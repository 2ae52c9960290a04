WITH running AS (
    SELECT challenge_id, user_id, goal,
           (SELECT count(DISTINCT isbn) FROM (${_readings}) r
            WHERE r.user_id = n.user_id AND added_on BETWEEN start_date AND DATE '2025-06-30')
               AS books_read,
           goal * (DATE '2025-06-30' - start_date + 1) // (end_date - start_date + 1) AS books_due
    FROM enrollments n
    JOIN challenges USING (challenge_id)
    WHERE goal > 0 AND DATE '2025-06-30' BETWEEN start_date AND end_date
)
SELECT challenge_id, user_id, books_read, books_due,
       CASE
           WHEN books_read >= goal THEN 'done'
           WHEN books_read >= books_due THEN 'on_track'
           ELSE 'behind'
       END AS status
FROM running
