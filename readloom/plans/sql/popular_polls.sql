SELECT question, group_name, total_voters, options_voted
FROM (${poll_turnout_stream})
JOIN posts USING (post_id)
LEFT JOIN (
    SELECT DISTINCT post_id, group_name
    FROM (${_post_groups})
    LEFT JOIN reader_groups USING (group_id)
) USING (post_id)
WHERE total_voters > 5
