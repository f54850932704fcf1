SELECT * EXCLUDE (mean), 100 * mean / lag(mean, 4) OVER series - 100 AS price_growth_yoy
FROM {{_quarterly_prices}}
WHERE property_type IS NOT NULL
WINDOW series AS (PARTITION BY property_type, residential_type ORDER BY year, quarter)
