WITH changes AS (
    SELECT * EXCLUDE (change_id, changed_at, batch_no, is_update) FROM (SELECT DISTINCT * FROM raw_sales_changes)
)
(SELECT * FROM {{_filings}} UNION ALL SELECT * EXCLUDE (change_action) FROM changes WHERE change_action = 'INSERT')
EXCEPT ALL
SELECT * EXCLUDE (change_action) FROM changes WHERE change_action = 'DELETE'
