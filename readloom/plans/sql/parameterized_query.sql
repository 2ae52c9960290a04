SELECT isbn, count(*) AS entries
FROM shelf_entries
WHERE (shelf = 'Favoritos' OR shelf = 'x'' OR ''1''=''1') AND added_on >= DATE '2025-01-01'
GROUP BY isbn
