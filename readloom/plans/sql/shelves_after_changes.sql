SELECT bookcase_id, isbn, shelf, added_on FROM (${shelf_entry_history}) WHERE to_batch IS NULL
