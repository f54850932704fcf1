SELECT * EXCLUDE (file_id, record_no) FROM {{_ingested}} ORDER BY file_id, record_no LIMIT 10000
