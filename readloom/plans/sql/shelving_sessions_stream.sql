WITH marked AS (
    SELECT user_id, shelf, changed_at AS instant,
           instant - lag(instant) OVER (PARTITION BY user_id ORDER BY instant)
               > INTERVAL 30 MINUTES AS starts_anew
    FROM (${_changes})
    JOIN bookcases USING (bookcase_id)
    WHERE changed_at IS NOT NULL AND user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY user_id ORDER BY instant) AS visit
    FROM marked
)
SELECT user_id, min(instant) AS started_at, max(instant) AS ended_at, count(*) AS total_changes,
       count(*) FILTER (shelf = 'Lidos') AS read_changes
FROM numbered
GROUP BY user_id, visit
