SELECT foreign_key, pointer AS missing_key, count(*) AS uses
FROM (${_foreign_key_values})
WHERE pointer IS NOT NULL AND NOT found
GROUP BY ALL
