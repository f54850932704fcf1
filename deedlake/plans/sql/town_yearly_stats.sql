-- Means are rounded in whole numbers of half cents, because DuckDB divides decimals as doubles.
SELECT
    town,
    year,
    count(*) AS total_sales,
    sum(price)::DECIMAL(18, 2) AS total_volume,
    (((200 * sum(price))::HUGEINT + count(price)) // (2 * count(price)) * 0.01)::DECIMAL(12, 2) AS avg_sale_price,
    round(median(price), 2)::DECIMAL(12, 2) AS median_sale_price,
    min(sale_amount) AS min_sale_price,
    max(sale_amount) AS max_sale_price,
    (
        ((200 * sum(assessed_value))::HUGEINT + sign(sum(assessed_value)) * count(assessed_value))
        // (2 * count(assessed_value)) * 0.01
    )::DECIMAL(12, 2) AS avg_assessed_value,
    avg(sales_ratio) AS avg_sales_ratio
FROM {{_market_sales}}
GROUP BY town, year
