SELECT * EXCLUDE (record_no) FROM {{_ingested}}
