SELECT DISTINCT *
FROM (SELECT user_id, unnest(group_ids) AS group_id FROM users)
WHERE group_id IS NOT NULL
