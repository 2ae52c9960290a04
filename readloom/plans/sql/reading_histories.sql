SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY added_on NULLS LAST, isbn, bookcase_id)::INT
           AS entry_no,
       bookcase_id, isbn, title, added_on
FROM (${_owned_entries})
LEFT JOIN books USING (isbn)
WHERE shelf = 'Lidos'
