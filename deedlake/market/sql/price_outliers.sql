WITH compared AS (
    SELECT
        serial_number,
        town,
        property_type,
        sale_year,
        sale_amount,
        count(*) OVER peers AS peer_count,
        quantile_cont(price, 0.25) OVER peers AS q1,
        quantile_cont(price, 0.75) OVER peers AS q3
    FROM {{_market_sales}}
    WINDOW peers AS (PARTITION BY town, property_type, sale_year)
)
SELECT *, if(sale_amount > q3, 'high', 'low') AS side
FROM compared
WHERE peer_count >= 5 AND sale_amount NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
