SELECT date_trunc('hour', changed_at) AS hour_start, shelf,
       count(*) FILTER (is_insert) AS inserts, count(*) FILTER (NOT is_insert) AS updates,
       count(*) FILTER (added_on < changed_at::DATE) AS backdated
FROM (${_changes})
WHERE changed_at IS NOT NULL AND shelf IS NOT NULL
GROUP BY ALL
