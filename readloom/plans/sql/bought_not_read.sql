WITH owned AS (${_owned_entries}), bought AS (
    SELECT user_id, isbn, sum(quantity)::BIGINT AS units
    FROM (${_purchase_lines})
    WHERE user_id IS NOT NULL AND isbn IS NOT NULL
    GROUP BY ALL
)
SELECT b.*,
       EXISTS (SELECT 1 FROM owned o WHERE o.user_id = b.user_id AND o.isbn = b.isbn) AS shelved
FROM bought b
ANTI JOIN (${_read_books}) USING (user_id, isbn)
WHERE units > 0
