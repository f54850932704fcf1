SELECT
    serial_number,
    sale.town,
    date_recorded,
    sale_amount,
    benchmark.year AS benchmark_year,
    median_sale_price AS benchmark_median,
    if(sale_amount > median_sale_price, 'high', 'low') AS alert
FROM {{_market_sales of raw_sales_increment}} AS sale
ASOF JOIN {{town_yearly_stats}} AS benchmark ON sale.town = benchmark.town AND sale.year >= benchmark.year
WHERE sale_amount > 3 * median_sale_price OR 3 * sale_amount < median_sale_price
