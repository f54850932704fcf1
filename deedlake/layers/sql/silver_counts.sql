SELECT count(*) AS total_records, count(*) FILTER (is_valid_sale) AS valid_records
FROM {{_silver}}
