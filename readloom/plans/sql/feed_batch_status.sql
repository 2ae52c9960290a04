SELECT batch_no, count(*) - count(reason) AS added, count(reason) AS ignored,
       0::BIGINT AS too_late, 0::BIGINT AS waiting
FROM (SELECT DISTINCT batch_no, change_id FROM shelf_changes)
LEFT JOIN (${ignored_shelf_changes}) USING (batch_no, change_id)
GROUP BY batch_no
