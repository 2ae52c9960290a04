WITH shelved AS (
    SELECT isbn, count(DISTINCT user_id) FILTER (shelf = 'Lidos') AS readers,
           count(DISTINCT user_id) FILTER (shelf = 'Favoritos') AS fans
    FROM (${_owned_entries})
    GROUP BY isbn
), reviewed AS (
    SELECT isbn, count(*) AS reviews, avg(rating) AS avg_rating, median(rating) AS median_rating
    FROM posts
    WHERE kind = 'review'
    GROUP BY isbn
), sold AS (
    SELECT isbn, sum(quantity)::BIGINT AS units FROM (${_purchase_lines}) GROUP BY isbn
)
SELECT isbn, title, coalesce(readers, 0) AS readers, coalesce(fans, 0) AS fans,
       coalesce(reviews, 0) AS total_reviews, avg_rating, median_rating,
       coalesce(units, 0) AS units_sold
FROM books
LEFT JOIN shelved USING (isbn)
LEFT JOIN reviewed USING (isbn)
LEFT JOIN sold USING (isbn)
