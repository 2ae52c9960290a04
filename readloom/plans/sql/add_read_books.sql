WITH answers AS (
    SELECT change_id, bookcase_id, isbn,
           CASE
               WHEN coalesce(isbn, '') = '' THEN 'empty_isbn'
               WHEN NOT EXISTS (SELECT 1 FROM bookcases b WHERE b.bookcase_id = r.bookcase_id)
                   THEN 'unknown_bookcase'
               WHEN isbn NOT IN (SELECT isbn FROM books) THEN 'unknown_book'
               WHEN EXISTS (
                   SELECT 1 FROM shelf_entries e
                   WHERE e.bookcase_id = r.bookcase_id AND e.isbn = r.isbn AND e.shelf = 'Lidos')
                   THEN 'already_shelved'
               WHEN change_id > min(change_id) OVER (PARTITION BY bookcase_id, isbn) THEN 'repeated'
               ELSE 'added'
           END AS outcome
    FROM (${_changes}) r
    WHERE is_insert AND shelf = 'Lidos'
)
SELECT *, CASE WHEN outcome = 'added' THEN DATE '2025-07-07' END AS added_on FROM answers
