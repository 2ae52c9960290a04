-- Each change once, with its time as a plain UTC timestamp.
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at),
       old_bookcase_id IS NULL AND old_isbn IS NULL AND old_shelf IS NULL AS is_insert
FROM shelf_changes
