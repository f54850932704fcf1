SELECT * EXCLUDE (load_timestamp, source_file) FROM {{input}}
