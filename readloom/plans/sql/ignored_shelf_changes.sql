WITH feed AS (${_changes}), versions AS (${_replayed_versions})
SELECT change_id, batch_no,
       CASE
           WHEN shelf IS NULL THEN 'no_shelf'
           WHEN coalesce(isbn, '') = '' THEN 'empty_isbn'
           WHEN NOT EXISTS (SELECT 1 FROM bookcases b WHERE b.bookcase_id = f.bookcase_id)
               THEN 'unknown_bookcase'
           WHEN isbn NOT IN (SELECT isbn FROM books) THEN 'unknown_book'
           WHEN NOT is_insert AND NOT EXISTS (
               SELECT 1 FROM versions v
               WHERE v.bookcase_id = f.old_bookcase_id AND v.isbn = f.old_isbn
                 AND v.shelf = f.old_shelf AND v.to_batch = f.batch_no) THEN 'not_stored'
           WHEN EXISTS (
               SELECT 1 FROM versions v
               WHERE v.bookcase_id = f.bookcase_id AND v.isbn = f.isbn
                 AND v.shelf = f.shelf AND v.from_batch = f.batch_no) THEN 'repeated'
           ELSE 'already_shelved'
       END AS reason
FROM feed f
ANTI JOIN versions USING (change_id)
