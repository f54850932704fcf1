SELECT
    year,
    month,
    property_type,
    (((200 * sum(price))::HUGEINT + count(price)) // (2 * count(price)) * 0.01)::DECIMAL(12, 2) AS avg_price,
    count(*) AS sales_volume,
    100 * avg(price) / any_value(base_price) AS price_index,
    sum(price) AS total
FROM {{_priced}}
LEFT JOIN {{index_base_prices}} USING (property_type)
GROUP BY year, month, property_type
