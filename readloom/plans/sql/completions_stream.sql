WITH feed AS (${_changes})
${_completions_after_feed}
