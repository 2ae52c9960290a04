WITH spelled AS (
    SELECT *, translate(isbn, '- ', '') AS digits FROM books
), homes AS (
    SELECT *, CASE WHEN regexp_full_match(digits, '[0-9]{13}')
                   THEN first(isbn) OVER (PARTITION BY digits ORDER BY length(isbn), isbn)
                   ELSE isbn END AS home
    FROM spelled
)
SELECT isbn, title,
    (SELECT count(*) FROM homes h WHERE h.home = b.isbn) AS spellings,
    (SELECT count(DISTINCT genre) FROM (${_book_genres}) JOIN homes h USING (isbn)
     WHERE h.home = b.isbn) AS total_genres,
    (SELECT count(DISTINCT (bookcase_id, shelf)) FROM shelf_entries JOIN homes h USING (isbn)
     WHERE h.home = b.isbn) AS entries,
    (SELECT count(*) FROM posts JOIN homes h USING (isbn)
     WHERE h.home = b.isbn AND kind = 'review') AS total_reviews,
    (SELECT count(DISTINCT user_id) FROM (${_author_books}) JOIN homes h USING (isbn)
     WHERE h.home = b.isbn) AS total_authors,
    (SELECT count(*) FROM (${_purchase_lines}) JOIN homes h USING (isbn)
     WHERE h.home = b.isbn) AS purchase_lines
FROM homes b
WHERE isbn = home
