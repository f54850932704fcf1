SELECT
    property_type,
    coalesce(residential_type, 'N/A') AS residential_type,
    year,
    quarter,
    count(*) AS total_sales,
    (((200 * sum(price))::HUGEINT + count(price)) // (2 * count(price)) * 0.01)::DECIMAL(12, 2) AS avg_price,
    round(median(price), 2)::DECIMAL(12, 2) AS median_price,
    avg(price) AS mean
FROM {{_priced}}
GROUP BY 1, 2, 3, 4
