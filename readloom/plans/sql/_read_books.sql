SELECT DISTINCT user_id, isbn FROM (${_owned_entries}) WHERE shelf = 'Lidos'
