SELECT purchase_id, user_id, line.isbn AS isbn, line.quantity AS quantity
FROM (SELECT purchase_id, user_id, unnest(line_items) AS line FROM purchases)
