WITH sales AS (
    SELECT DISTINCT town, address_key, date_recorded FROM {{_market_sales}} WHERE address <> ''
),
held AS (
    SELECT
        town,
        lead(date_recorded) OVER (PARTITION BY town, address_key ORDER BY date_recorded) AS resold_on,
        resold_on IS NOT NULL AS is_resale,
        coalesce(resold_on, max(date_recorded) OVER ()) - date_recorded AS length
    FROM sales
),
steps AS (
    SELECT town, length, 1 - count(*) / (SELECT count(*) FROM held WHERE town = sold.town AND length >= sold.length) AS staying
    FROM held AS sold
    WHERE is_resale
    GROUP BY town, length
)
SELECT
    town,
    held_years,
    count(*) AS holdings,
    count(*) FILTER (is_resale AND length <= 365 * held_years) AS resold,
    count(*) FILTER (length > 365 * held_years) AS still_held,
    (SELECT 1 - coalesce(product(staying), 1) FROM steps WHERE town = held.town AND length <= 365 * held_years) AS resale_probability
FROM held, (VALUES (1), (2), (5), (10), (20)) AS horizons (held_years)
GROUP BY town, held_years
