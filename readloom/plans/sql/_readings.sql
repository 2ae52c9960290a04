SELECT * FROM (${_owned_entries}) WHERE shelf = 'Lidos' AND added_on IS NOT NULL
