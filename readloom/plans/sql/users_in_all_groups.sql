SELECT user_id, user_name
FROM users
WHERE list_has_all(
    coalesce(group_ids, []),
    (SELECT coalesce(list(group_id), []) FROM reader_groups WHERE category = 'Fantasia')
)
