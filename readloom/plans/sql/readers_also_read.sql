WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY isbn) AS readers FROM (${_read_books})
), pairs AS (
    SELECT a.isbn, b.isbn AS other_isbn, count(*) AS shared_readers,
           shared_readers / (a.readers + b.readers - shared_readers) AS similarity
    FROM sized a
    JOIN sized b ON a.user_id = b.user_id AND a.isbn <> b.isbn
    GROUP BY a.isbn, b.isbn, a.readers, b.readers
    HAVING shared_readers >= 3
)
SELECT isbn,
       row_number() OVER (PARTITION BY isbn ORDER BY similarity DESC, other_isbn)::INT AS place,
       other_isbn, shared_readers, similarity
FROM pairs
QUALIFY place <= 10
