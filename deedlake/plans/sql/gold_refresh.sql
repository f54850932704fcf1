SELECT table_name, record_count FROM {{_table_counts}} WHERE layer = 'gold'
