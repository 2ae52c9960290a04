SELECT isbn, title, count(*) AS total_reviews, count(rating) AS rated_reviews,
       avg(rating) AS avg_rating
FROM posts
JOIN books USING (isbn)
WHERE kind = 'review'
GROUP BY isbn, title
