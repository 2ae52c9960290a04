SELECT DISTINCT *
FROM (SELECT post_id, unnest(group_ids) AS group_id FROM posts)
WHERE group_id IS NOT NULL
