SELECT challenge_id,
       row_number() OVER (PARTITION BY challenge_id ORDER BY books_read DESC, user_id)::INT
           AS place,
       user_id, user_name, books_read
FROM (${challenge_progress})
LEFT JOIN users USING (user_id)
QUALIFY place <= 10
