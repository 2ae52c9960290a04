SELECT n.challenge_id, n.user_id, n.recorded_books, c.goal,
       count(DISTINCT r.isbn) AS books_read,
       coalesce(books_read >= 1 AND books_read >= c.goal, false) AS qualifies
FROM enrollments n
LEFT JOIN challenges c USING (challenge_id)
LEFT JOIN (${_readings}) r
  ON r.user_id = n.user_id AND r.added_on BETWEEN n.start_date AND c.end_date
GROUP BY n.challenge_id, n.user_id, n.recorded_books, c.goal
