WITH cells AS MATERIALIZED (
    SELECT list_year, column_name, if(trim(text, ' ') <> '', text, NULL) AS text, number
    FROM (
        SELECT
            list_year::BIGINT AS list_year,
            unnest(['town', 'property_type', 'residential_type', 'non_use_code', 'assessed_value', 'sale_amount', 'sales_ratio']) AS column_name,
            unnest([town, property_type, residential_type, non_use_code]) AS text,
            unnest([NULL, NULL, NULL, NULL, assessed_value::DOUBLE, sale_amount::DOUBLE, sales_ratio]) AS number
        FROM {{_silver}}
        WHERE list_year IS NOT NULL
    )
),
paired AS (
    SELECT *, true AS is_now FROM cells
    UNION ALL SELECT * REPLACE (list_year + 1 AS list_year), false FROM cells
),
shares AS (
    SELECT
        list_year,
        column_name,
        number,
        count(*) FILTER (is_now) / nullif(sum(count(*) FILTER (is_now)) OVER whole, 0)
            - count(*) FILTER (NOT is_now) / nullif(sum(count(*) FILTER (NOT is_now)) OVER whole, 0) AS gap
    FROM paired
    WHERE text IS NOT NULL OR number IS NOT NULL
    GROUP BY list_year, column_name, text, number
    WINDOW whole AS (PARTITION BY list_year, column_name)
),
distances AS (
    SELECT list_year, column_name, if(count(number) = 0, sum(abs(gap)) / 2, max(abs(gap_so_far))) AS distance
    FROM (SELECT *, sum(gap) OVER (PARTITION BY list_year, column_name ORDER BY number) AS gap_so_far FROM shares)
    GROUP BY ALL
)
SELECT
    list_year::INTEGER AS list_year,
    column_name,
    count(*) FILTER (is_now) AS record_count,
    count(*) FILTER (NOT is_now) AS prior_count,
    count(*) FILTER (is_now AND text IS NULL AND number IS NULL) / record_count AS missing_share,
    count(*) FILTER (NOT is_now AND text IS NULL AND number IS NULL) / prior_count AS prior_missing_share,
    distance
FROM paired
LEFT JOIN distances USING (list_year, column_name)
GROUP BY list_year, column_name, distance
HAVING record_count > 0 AND prior_count > 0
