WITH feed AS (${_changes})
SELECT bookcase_id, isbn, shelf, added_on, from_batch, to_batch FROM (${_replayed_versions})
