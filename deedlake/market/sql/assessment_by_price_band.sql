WITH sales AS (
    SELECT
        list_year,
        price,
        assessed_value::DOUBLE / sale_amount::DOUBLE AS ratio,
        ratio / median(ratio) OVER peers AS relative_ratio,
        count(*) OVER peers AS peer_count,
        quantile_cont(price, [0.25, 0.5, 0.75]) OVER peers AS quartiles
    FROM {{_market_sales}}
    WHERE assessed_value > 0 AND list_year IS NOT NULL
    WINDOW peers AS (PARTITION BY town, list_year)
)
SELECT
    list_year,
    (len(list_filter(quartiles, lambda quartile: price > quartile)) + 1)::INTEGER AS price_band,
    count(*) AS total_sales,
    median(relative_ratio) AS median_relative_ratio
FROM sales
WHERE peer_count >= 8
GROUP BY 1, 2
