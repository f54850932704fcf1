SELECT
    list_year,
    sale_year,
    count(*) AS record_count,
    count(*) FILTER (is_valid_sale) AS valid_sales,
    coalesce(sum(sale_amount) FILTER (is_valid_sale), 0)::DECIMAL(24, 2) AS total_volume
FROM (
    SELECT * FROM {{_silver}} WHERE list_year IS DISTINCT FROM 2022
    UNION ALL
    SELECT * FROM {{_silver of raw_sales_reload}} WHERE list_year = 2022
)
GROUP BY list_year, sale_year
