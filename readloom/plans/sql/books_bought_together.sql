WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY isbn) AS baskets
    FROM (SELECT DISTINCT purchase_id, isbn FROM (${_purchase_lines}) WHERE isbn IS NOT NULL)
)
SELECT a.isbn AS isbn_a, b.isbn AS isbn_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       together * (SELECT count(DISTINCT purchase_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a
JOIN items b ON a.purchase_id = b.purchase_id AND a.isbn < b.isbn
GROUP BY a.isbn, b.isbn, a.baskets, b.baskets
HAVING together >= 3
