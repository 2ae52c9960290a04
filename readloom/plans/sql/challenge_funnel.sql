SELECT challenge_id, count(user_id) AS enrolled, count(*) FILTER (books_read > 0) AS started,
       count(*) FILTER (qualifies) AS finished,
       avg(books_read / c.goal) FILTER (c.goal > 0) AS mean_attainment
FROM challenges c
LEFT JOIN (${_enrollment_counts}) USING (challenge_id)
GROUP BY challenge_id
