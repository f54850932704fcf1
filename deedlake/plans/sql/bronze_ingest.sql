SELECT * EXCLUDE (file_id, record_no) FROM {{_ingested}}
