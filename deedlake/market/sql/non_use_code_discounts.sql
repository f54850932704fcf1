WITH sales AS (
    SELECT *, count(*) OVER (PARTITION BY year) AS year_sales, regexp_extract(non_use_code, '^ *([0-9]*)', 1) AS digits
    FROM {{_priced}}
)
SELECT
    CASE WHEN length(digits) BETWEEN 1 AND 9 THEN digits::INTEGER END AS code_no,
    year,
    count(*) AS total_sales,
    100 * count(*) / any_value(year_sales) AS share_pct,
    count(median_sale_price) AS compared_sales,
    median(sale_amount::DOUBLE / median_sale_price::DOUBLE) AS median_relative_price
FROM sales
LEFT JOIN {{town_yearly_stats}} USING (town, year)
WHERE NOT is_arms_length
GROUP BY 1, 2
