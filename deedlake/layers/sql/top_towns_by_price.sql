SELECT
    row_number() OVER (ORDER BY avg_sale_price DESC, town)::INTEGER AS town_rank,
    town, year, total_sales, avg_sale_price, median_sale_price
FROM {{town_yearly_stats}}
WHERE year = 2023
QUALIFY town_rank <= 10
