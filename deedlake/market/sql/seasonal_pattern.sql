WITH sales AS (
    SELECT *, median(price) OVER (PARTITION BY property_type, year) AS year_median
    FROM {{_priced}}
    WHERE property_type IS NOT NULL
),
months AS (
    SELECT property_type, year, month, count(*) AS n, median(price) / any_value(year_median) AS relative_price
    FROM sales
    GROUP BY property_type, year, month
)
SELECT
    property_type,
    month,
    sum(n)::BIGINT AS total_sales,
    count(*)::INTEGER AS years_seen,
    12 * sum(n) / sum(sum(n)) OVER (PARTITION BY property_type) AS volume_factor,
    avg(relative_price) AS price_factor
FROM months
GROUP BY property_type, month
