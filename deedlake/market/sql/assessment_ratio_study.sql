WITH sales AS (
    SELECT *, assessed_value / sale_amount AS ratio, median(ratio) OVER (PARTITION BY town, list_year) AS middle
    FROM {{_market_sales}}
    WHERE assessed_value > 0 AND list_year IS NOT NULL
)
SELECT
    town,
    list_year,
    count(*) AS total_sales,
    median(ratio) AS median_ratio,
    avg(ratio) AS mean_ratio,
    sum(assessed_value) / sum(sale_amount) AS weighted_ratio,
    100 * avg(abs(ratio - middle)) / median_ratio AS dispersion,
    mean_ratio / weighted_ratio AS price_differential
FROM sales
GROUP BY town, list_year
