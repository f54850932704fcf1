SELECT property_type, count(*) AS total_sales, sum(sale_amount)::DOUBLE / count(sale_amount) AS avg_price
FROM {{_silver}}
WHERE is_valid_sale
GROUP BY ALL
