SELECT DISTINCT user_id
FROM shelf_changes
JOIN bookcases USING (bookcase_id)
WHERE shelf = 'Lidos' AND user_id IS NOT NULL
