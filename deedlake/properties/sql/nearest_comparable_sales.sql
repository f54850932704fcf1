WITH sales AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id
    FROM (
        SELECT DISTINCT serial_number, town, property_type, date_recorded, sale_amount, location, point.lon, point.lat
        FROM {{_located}}
        WHERE is_valid_sale AND is_arms_length AND sale_amount > 0 AND property_type <> '' AND point IS NOT NULL
    )
),
nearest AS (
    SELECT
        a.id,
        b.sale_amount::DECIMAL(13, 3) AS price,
        2 * 6371 * asin(sqrt(
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
        )) AS km
    FROM sales AS a
    JOIN sales AS b USING (town, property_type)
    WHERE a.date_recorded - b.date_recorded BETWEEN 1 AND 365
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY km, b.date_recorded DESC, b.sale_amount) <= 5
)
SELECT
    sales.* EXCLUDE (id, lon, lat),
    count(km)::INTEGER AS comparable_count,
    median(price) AS comparable_median,
    max(km) AS farthest_km
FROM sales
LEFT JOIN nearest USING (id)
GROUP BY ALL
