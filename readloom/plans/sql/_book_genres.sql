SELECT DISTINCT * FROM (SELECT isbn, unnest(genres) AS genre FROM books) WHERE genre IS NOT NULL
