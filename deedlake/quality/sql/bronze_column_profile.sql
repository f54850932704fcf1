WITH cells AS (
    SELECT *, coalesce(trim(value, ' ') <> '', false) AS filled
    FROM (SELECT * EXCLUDE (load_timestamp, source_file) FROM raw_sales)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
),
top AS (
    SELECT column_name, value AS top_value, count(*) AS n
    FROM cells
    WHERE filled
    GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) = 1
),
parsed AS (
    UNPIVOT (SELECT count(COLUMNS('^(list_year|date_recorded|assessed_value|sale_amount|sales_ratio)$')) FROM {{_checked}})
    ON * INTO NAME column_name VALUE readable
)
SELECT
    column_name,
    count(*) FILTER (value IS NULL) AS null_count,
    count(value) FILTER (NOT filled) AS blank_count,
    count(DISTINCT value) FILTER (filled) AS distinct_count,
    (max(length(value)) FILTER (filled))::INTEGER AS max_length,
    any_value(top_value) AS top_value,
    coalesce(any_value(n), 0) AS top_count,
    count(*) FILTER (filled) - any_value(readable) AS unparsable_count
FROM cells
LEFT JOIN top USING (column_name)
LEFT JOIN parsed USING (column_name)
GROUP BY column_name
