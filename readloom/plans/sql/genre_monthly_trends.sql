WITH volumes AS (
    SELECT genre, date_trunc('month', added_on)::DATE AS month_start, count(*) AS read_entries
    FROM shelf_entries
    JOIN (${_book_genres}) USING (isbn)
    WHERE shelf = 'Lidos' AND added_on IS NOT NULL
    GROUP BY ALL
)
SELECT v.*, v.read_entries / sum(v.read_entries) OVER (PARTITION BY v.month_start) AS share,
       coalesce(p.read_entries, 0) AS previous_entries
FROM volumes v
LEFT JOIN volumes p ON p.genre = v.genre AND p.month_start + INTERVAL 1 MONTH = v.month_start
