WITH votes AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY post_id, option_id) AS option_voters
    FROM poll_votes
    WHERE user_id IS NOT NULL AND post_id IN (SELECT post_id FROM posts WHERE kind = 'poll')
)
SELECT post_id, count(DISTINCT user_id) AS total_voters, count(DISTINCT option_id) AS options_voted,
       first(option_id ORDER BY option_voters DESC, option_id) AS leading_option_id,
       total_voters > 5 AS is_popular
FROM votes
GROUP BY post_id
