WITH windowed AS (
    SELECT isbn, bookcase_id,
           time_bucket(INTERVAL 6 HOURS, changed_at)
               - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (${_changes})
    JOIN books USING (isbn)
    WHERE is_insert AND changed_at IS NOT NULL AND bookcase_id IS NOT NULL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY total_bookcases DESC, isbn)::INT
           AS place,
       isbn, total_bookcases
FROM (
    SELECT window_start, isbn, count(DISTINCT bookcase_id) AS total_bookcases
    FROM windowed
    GROUP BY ALL
)
QUALIFY place <= 10
