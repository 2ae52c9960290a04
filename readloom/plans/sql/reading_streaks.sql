WITH months AS (
    SELECT DISTINCT user_id, date_trunc('month', added_on)::DATE AS month FROM (${_readings})
), runs AS (
    SELECT user_id, min(month) AS first_month, count(*) AS length
    FROM (
        SELECT *, month - to_months(rank() OVER (PARTITION BY user_id ORDER BY month)::INT) AS run
        FROM months
    )
    GROUP BY user_id, run
)
SELECT user_id, max(length) AS longest_months,
       first(first_month ORDER BY length DESC, first_month) AS first_month, count(*) AS streaks
FROM runs
GROUP BY user_id
