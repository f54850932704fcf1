WITH months AS (
    SELECT
        town,
        property_type,
        year,
        month,
        count(*) AS sales_volume,
        (((200 * sum(price))::HUGEINT + count(price)) // (2 * count(price)) * 0.01)::DECIMAL(12, 2) AS avg_price,
        avg(price) AS mean
    FROM {{_priced}}
    WHERE property_type IS NOT NULL
    GROUP BY town, property_type, year, month
),
bases AS (
    SELECT town, property_type, year AS base_year, avg(mean) AS base
    FROM months
    WHERE year >= 2001
    GROUP BY town, property_type, year
    QUALIFY year = min(year) OVER (PARTITION BY town, property_type)
)
SELECT
    this.* EXCLUDE (mean),
    base_year,
    100 * this.mean / base AS price_index,
    100 * this.mean / earlier.mean - 100 AS yoy_change
FROM months AS this
LEFT JOIN bases USING (town, property_type)
LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM months) AS earlier USING (town, property_type, year, month)
