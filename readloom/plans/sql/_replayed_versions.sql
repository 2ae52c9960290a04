-- Applies the "feed" of the enclosing statement to the shelves, one batch after another.
WITH RECURSIVE usable AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_no) AS step
    FROM feed
    WHERE shelf IS NOT NULL
      AND isbn <> ''
      AND isbn IN (SELECT isbn FROM books)
      AND bookcase_id IN (SELECT bookcase_id FROM bookcases)
), states AS (
    SELECT 0::BIGINT AS step, bookcase_id, isbn, shelf, added_on,
           NULL::INT AS from_batch, NULL::INT AS to_batch, NULL::BIGINT AS change_id
    FROM shelf_entries
    UNION ALL
    -- A row that is no entry keeps the recursion going while the shelves are empty.
    SELECT 0, NULL, NULL, NULL, NULL, NULL, NULL, NULL
    UNION ALL (
        WITH batch AS (
            SELECT u.*
            FROM usable u
            WHERE u.step IN (SELECT step + 1 FROM states)
              AND (u.is_insert OR EXISTS (
                  SELECT 1 FROM states s
                  WHERE s.to_batch IS NULL AND s.bookcase_id = u.old_bookcase_id
                    AND s.isbn = u.old_isbn AND s.shelf = u.old_shelf))
        ), after_removal AS (
            SELECT s.step + 1 AS step, s.bookcase_id, s.isbn, s.shelf, s.added_on, s.from_batch,
                   coalesce(s.to_batch, r.batch_no) AS to_batch, s.change_id
            FROM states s
            LEFT JOIN (SELECT DISTINCT old_bookcase_id, old_isbn, old_shelf, batch_no FROM batch) r
              ON s.bookcase_id = r.old_bookcase_id AND s.isbn = r.old_isbn AND s.shelf = r.old_shelf
            WHERE s.step < (SELECT max(step) FROM usable)
        )
        SELECT * FROM after_removal
        UNION ALL (
            SELECT b.step, b.bookcase_id, b.isbn, b.shelf, b.added_on, b.batch_no, NULL, b.change_id
            FROM batch b
            ANTI JOIN (SELECT * FROM after_removal WHERE to_batch IS NULL) s
              USING (bookcase_id, isbn, shelf)
            QUALIFY b.change_id
                = min(b.change_id) OVER (PARTITION BY b.bookcase_id, b.isbn, b.shelf)
        )
    )
)
SELECT * EXCLUDE (step)
FROM states
WHERE step = (SELECT max(step) FROM states) AND isbn IS NOT NULL
