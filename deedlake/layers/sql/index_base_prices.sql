SELECT property_type, count(*)::INTEGER AS base_months, sum(n)::BIGINT AS base_sales, avg(mean) AS base_price
FROM (
    SELECT property_type, month, count(*) AS n, avg(price) AS mean
    FROM {{_priced}}
    WHERE year = 2001 AND property_type IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
