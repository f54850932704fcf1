WITH quarters AS {{_quarterly_prices}}
SELECT this.* EXCLUDE (mean), 100 * this.mean / earlier.mean - 100 AS price_growth_yoy
FROM quarters AS this
LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM quarters) AS earlier
    USING (property_type, residential_type, year, quarter)
WHERE this.property_type IS NOT NULL
