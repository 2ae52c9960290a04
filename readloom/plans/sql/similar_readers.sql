WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS books
    FROM (${_read_books})
    QUALIFY books >= 10
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_books,
       shared_books / (a.books + b.books - shared_books) AS similarity
FROM sized a
JOIN sized b ON a.isbn = b.isbn AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.books, b.books
HAVING 5 * shared_books >= 3 * (a.books + b.books - shared_books)
