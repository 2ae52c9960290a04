SELECT user_name AS author_name, nationality, count(DISTINCT genre) AS distinct_genres
FROM (${_author_books})
JOIN (${_book_genres}) USING (isbn)
JOIN users USING (user_id)
GROUP BY user_id, user_name, nationality
HAVING distinct_genres > 1
