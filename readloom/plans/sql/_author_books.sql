SELECT DISTINCT *
FROM (SELECT user_id, unnest(authored_isbns) AS isbn FROM users WHERE is_author)
WHERE isbn IS NOT NULL
