WITH feed AS (SELECT * REPLACE (0 AS batch_no) FROM (${_changes}) WHERE is_insert)
${_completions_after_feed}
