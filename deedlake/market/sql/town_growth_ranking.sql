WITH RECURSIVE medians AS (
    SELECT town, year, median_sale_price, (median_sale_price * 100)::HUGEINT AS cents FROM {{town_yearly_stats}}
),
changes AS (
    SELECT
        this.*,
        this.cents - earlier.cents AS rise,
        ((20000 * rise + sign(rise) * earlier.cents) // (2 * earlier.cents) * 0.01)::DECIMAL(14, 2) AS growth_pct,
        max(this.cents) OVER (PARTITION BY this.town ORDER BY this.year) AS peak
    FROM medians AS this
    LEFT JOIN medians AS earlier ON earlier.town = this.town AND earlier.year = this.year - 1
),
streaks AS (
    SELECT town, year, 0 AS rising_years FROM changes WHERE coalesce(rise, 0) <= 0
    UNION ALL
    SELECT changes.town, changes.year, rising_years + 1
    FROM streaks
    JOIN changes ON changes.town = streaks.town AND changes.year = streaks.year + 1 AND rise > 0
)
SELECT
    town,
    year,
    median_sale_price,
    growth_pct,
    if(growth_pct IS NULL, NULL, rank() OVER (PARTITION BY year ORDER BY growth_pct DESC NULLS LAST))::INTEGER AS growth_rank,
    rising_years,
    ((20000 * (peak - cents) + peak) // (2 * peak) * 0.01)::DECIMAL(5, 2) AS below_peak_pct
FROM changes
JOIN streaks USING (town, year)
