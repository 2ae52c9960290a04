SELECT genre,
       row_number() OVER (
           PARTITION BY genre ORDER BY avg_rating DESC, rated_reviews DESC, isbn)::INT AS place,
       isbn, title, rated_reviews AS ratings, avg_rating
FROM (${book_ratings_stream})
JOIN (${_book_genres}) USING (isbn)
WHERE rated_reviews >= 5
QUALIFY place <= 10
