SELECT user_name, count(DISTINCT purchase_id) AS total_purchases,
       sum(quantity)::BIGINT AS total_books, avg(quantity) AS avg_quantity_per_line
FROM (${_purchase_lines})
JOIN users USING (user_id)
GROUP BY user_id, user_name
HAVING total_books > 2
