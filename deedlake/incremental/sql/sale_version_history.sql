WITH openers AS (
    SELECT * FROM {{_ordered_filings of (FROM raw_sales UNION ALL FROM raw_sales_increment)}}
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY serial_number ORDER BY place)
)
SELECT
    * EXCLUDE (load_timestamp, source_file, content, place, filings),
    (row_number() OVER sale)::INTEGER AS version_no,
    load_timestamp AS valid_from,
    lead(load_timestamp) OVER sale AS valid_to,
    lead(place) OVER sale IS NULL AS is_current
FROM openers
WINDOW sale AS (PARTITION BY serial_number ORDER BY place)
