WITH sales AS {{_market_sales}},
months AS (SELECT town, year, month, count(*) AS month_sales FROM sales GROUP BY ALL)
SELECT
    months.*,
    count(*) AS window_sales,
    sum(price)::DECIMAL(24, 2) AS window_volume,
    round(median(price), 2)::DECIMAL(12, 2) AS window_median
FROM months
JOIN sales
    ON sales.town = months.town
    AND (months.year - sales.year) * 12 + months.month - sales.month BETWEEN 0 AND 11
GROUP BY ALL
