SELECT title, favorite_bookcases, favorited_by
FROM (
    SELECT isbn, count(DISTINCT bookcase_id) AS favorite_bookcases,
           string_agg(DISTINCT user_name, ', ' ORDER BY user_name) AS favorited_by
    FROM (${_owned_entries})
    JOIN users USING (user_id)
    WHERE shelf = 'Favoritos'
    GROUP BY isbn
)
JOIN books USING (isbn)
WHERE favorite_bookcases > 1
