SELECT bookcase_id, isbn, shelf, added_on FROM shelf_entries
