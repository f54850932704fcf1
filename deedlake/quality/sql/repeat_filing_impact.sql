WITH sales AS (
    SELECT 'published' AS side, * FROM {{_silver}}
    UNION ALL SELECT 'latest', * EXCLUDE (filings) FROM {{silver_deduplicate}}
    UNION ALL SELECT 'latest', * FROM {{_silver}} WHERE trim(serial_number, ' ') = ''
)
SELECT
    town,
    sale_year AS year,
    count(*) FILTER (side = 'published') AS published_sales,
    coalesce(sum(sale_amount) FILTER (side = 'published'), 0)::DECIMAL(24, 2) AS published_volume,
    count(*) FILTER (side = 'latest') AS latest_sales,
    coalesce(sum(sale_amount) FILTER (side = 'latest'), 0)::DECIMAL(24, 2) AS latest_volume,
    100 * published_volume / nullif(latest_volume, 0) - 100 AS overstated_pct
FROM sales
WHERE is_valid_sale AND is_arms_length AND sale_amount > 0
GROUP BY town, sale_year
