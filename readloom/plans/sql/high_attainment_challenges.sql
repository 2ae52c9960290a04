SELECT challenge_id, group_name, goal,
       count(recorded_books) AS total_participants, avg(recorded_books) AS avg_books_read
FROM enrollments
JOIN challenges USING (challenge_id)
LEFT JOIN reader_groups USING (group_id)
GROUP BY challenge_id, group_name, goal
HAVING 10 * sum(recorded_books) > 7 * total_participants * goal
