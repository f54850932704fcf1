WITH compared AS (
    SELECT
        year,
        month,
        property_type,
        coalesce(before.sales_volume, 0) AS old_volume,
        coalesce(after.sales_volume, 0) AS new_volume,
        before.price_index AS old_index,
        after.price_index AS new_index,
        old_volume <> new_volume OR before.total <> after.total AS revised
    FROM {{_monthly_prices of raw_sales}} AS before
    FULL JOIN {{_monthly_prices of raw_sales_reload}} AS after USING (year, month, property_type)
    WHERE property_type IS NOT NULL
)
SELECT
    * EXCLUDE (revised),
    CASE
        WHEN old_volume = 0 THEN 'added'
        WHEN new_volume = 0 THEN 'removed'
        WHEN revised THEN 'sales'
        WHEN property_type IN (SELECT property_type FROM compared WHERE revised AND year = 2001) THEN 'base'
        ELSE 'unchanged'
    END AS cause
FROM compared
