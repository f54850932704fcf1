SELECT
    grouping(town, property_type, year)::INTEGER AS rollup_level,
    town,
    property_type,
    year,
    count(*) AS total_sales,
    sum(price)::DECIMAL(24, 2) AS total_volume,
    (((200 * sum(price))::HUGEINT + count(price)) // (2 * count(price)) * 0.01)::DECIMAL(12, 2) AS avg_price,
    round(median(price), 2)::DECIMAL(12, 2) AS median_price
FROM {{_priced}}
GROUP BY CUBE (town, property_type, year)
HAVING count(*) > 0
