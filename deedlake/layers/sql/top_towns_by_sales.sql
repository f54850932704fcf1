WITH towns AS (
    SELECT town, count(*) AS total_sales, count(sale_amount) AS n, (100 * sum(sale_amount))::HUGEINT AS cents
    FROM {{_silver}}
    WHERE is_valid_sale
    GROUP BY town
)
SELECT
    row_number() OVER (ORDER BY total_sales DESC, town)::INTEGER AS town_rank,
    town,
    total_sales,
    ((cents + 50 * n) // (100 * n))::DECIMAL(12, 0) AS avg_price,
    ((cents + 500000) // 1000000 * 0.01)::DECIMAL(18, 2) AS total_volume_millions
FROM towns
QUALIFY town_rank <= 10
