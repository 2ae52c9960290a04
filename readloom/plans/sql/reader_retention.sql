WITH readings AS (${_readings}), cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT user_id, date_trunc('month', min(added_on))::DATE AS cohort_month
        FROM readings
        GROUP BY user_id
    )
)
SELECT cohort_month, date_diff('month', cohort_month, added_on)::INT AS months_since,
       count(DISTINCT user_id) AS active_readers, cohort_size,
       active_readers / cohort_size AS retention
FROM readings
JOIN cohorts USING (user_id)
GROUP BY cohort_month, months_since, cohort_size
