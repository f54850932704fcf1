SELECT
    * EXCLUDE (total),
    100 * price_index / lag(price_index, 1) OVER series - 100 AS mom_change,
    100 * price_index / lag(price_index, 12) OVER series - 100 AS yoy_change
FROM {{_monthly_prices}}
WHERE property_type IS NOT NULL
WINDOW series AS (PARTITION BY property_type ORDER BY year, month)
