SELECT b.user_id, e.*
FROM shelf_entries e
JOIN bookcases b USING (bookcase_id)
WHERE b.user_id IS NOT NULL
