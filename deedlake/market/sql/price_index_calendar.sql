WITH sold AS (SELECT *, year * 12 + month - 1 AS period FROM {{monthly_price_index}}),
calendar AS (
    SELECT property_type, unnest(generate_series(min(period), max(period))) AS period FROM sold GROUP BY property_type
)
SELECT
    property_type,
    (period // 12)::INTEGER AS year,
    (period % 12 + 1)::INTEGER AS month,
    coalesce(sold.sales_volume, 0) AS sales_volume,
    last_value(sold.price_index IGNORE NULLS) OVER series AS price_index,
    sold.sales_volume IS NULL AS is_filled,
    100 * sold.price_index / lag(sold.price_index, 1) OVER series - 100 AS mom_change,
    100 * sold.price_index / lag(sold.price_index, 12) OVER series - 100 AS yoy_change
FROM calendar
LEFT JOIN sold USING (property_type, period)
WINDOW series AS (PARTITION BY property_type ORDER BY period)
