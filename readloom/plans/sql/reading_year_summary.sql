WITH dated AS (
    SELECT *, year(added_on)::INT AS read_year FROM (${_readings})
), leading_genres AS (
    SELECT user_id, read_year, genre AS top_genre
    FROM dated
    JOIN (${_book_genres}) USING (isbn)
    GROUP BY user_id, read_year, genre
    QUALIFY row_number() OVER (
        PARTITION BY user_id, read_year ORDER BY count(DISTINCT isbn) DESC, genre) = 1
)
SELECT user_id, read_year, count(DISTINCT isbn) AS books_read,
       count(DISTINCT month(added_on)) AS active_months, top_genre
FROM dated
LEFT JOIN leading_genres USING (user_id, read_year)
GROUP BY ALL
