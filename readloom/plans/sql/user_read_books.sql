SELECT bookcase_id, isbn, shelf, added_on
FROM (${_owned_entries})
WHERE user_id = 1 AND shelf = 'Lidos'
