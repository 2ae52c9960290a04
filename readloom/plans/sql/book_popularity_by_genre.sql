SELECT genre, title, count(post_id) AS total_reviews, avg(rating) AS avg_rating
FROM books b
JOIN (${_book_genres}) USING (isbn)
LEFT JOIN posts p ON p.isbn = b.isbn AND p.kind = 'review'
GROUP BY b.isbn, genre, title
