SELECT isbn, normalized,
       CASE
           WHEN NOT regexp_full_match(normalized, '[0-9]{13}') THEN 'malformed'
           WHEN list_sum([
               try_cast(normalized[i] AS INT) * (3 - 2 * (i % 2)) FOR i IN range(1, 14)
           ]) % 10 <> 0 THEN 'bad_check_digit'
           WHEN normalized <> isbn THEN 'reformatted'
           ELSE 'ok'
       END AS status,
       count(*) OVER (PARTITION BY normalized) AS spellings,
       (SELECT count(*) FROM shelf_entries e WHERE e.isbn = b.isbn) AS entries
FROM (SELECT isbn, replace(replace(isbn, '-', ''), ' ', '') AS normalized FROM books) b
