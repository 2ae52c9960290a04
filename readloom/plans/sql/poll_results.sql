SELECT post_id, option_id, voters, voters / total_voters AS share,
       voters > 0 AND voters = max(voters) OVER (PARTITION BY post_id) AS is_winner
FROM (SELECT post_id, option_id, count(DISTINCT user_id) AS voters FROM poll_votes GROUP BY ALL)
LEFT JOIN (${poll_turnout_stream}) USING (post_id)
WHERE post_id IN (SELECT post_id FROM posts WHERE kind = 'poll')
