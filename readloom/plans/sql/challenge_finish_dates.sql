WITH first_reads AS (
    SELECT challenge_id, user_id, start_date, goal, isbn, min(added_on) AS finished_on
    FROM enrollments
    JOIN challenges USING (challenge_id)
    JOIN (${_readings}) USING (user_id)
    WHERE added_on BETWEEN start_date AND end_date AND goal IS NOT NULL
    GROUP BY ALL
)
SELECT challenge_id, user_id, finished_on, (finished_on - start_date)::INT AS days_taken
FROM first_reads
QUALIFY row_number() OVER (PARTITION BY challenge_id, user_id ORDER BY finished_on)
    = greatest(goal, 1)
