WITH silver AS {{_silver}},
valid AS (
    SELECT
        count(*) AS sales,
        count(sale_amount) AS n,
        (100 * sum(sale_amount))::HUGEINT AS cents,
        median(sale_amount::DECIMAL(13, 3)) AS middle
    FROM silver
    WHERE is_valid_sale
),
metrics (metric_name, metric_number, earliest, latest) AS (
    SELECT 'total_sales', sales::DECIMAL(24, 3), NULL::DATE, NULL::DATE FROM valid
    UNION ALL SELECT 'total_volume_billions', ((cents + 500000000) // 1000000000)::BIGINT * 0.01, NULL, NULL FROM valid
    UNION ALL SELECT 'avg_sale_price', ((cents + 50 * n) // (100 * n))::BIGINT, NULL, NULL FROM valid
    UNION ALL SELECT 'median_sale_price', middle, NULL, NULL FROM valid
    UNION ALL SELECT 'total_towns', count(DISTINCT town), NULL, NULL FROM silver
    UNION ALL SELECT 'date_range', NULL, min(date_recorded), max(date_recorded) FROM silver
)
SELECT * REPLACE (metric_number::DECIMAL(24, 3) AS metric_number) FROM metrics
