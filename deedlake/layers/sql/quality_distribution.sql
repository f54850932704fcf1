WITH tiers AS (
    SELECT greatest(data_quality_score // 25, 1) AS tier, count(*) AS n FROM {{_silver}} GROUP BY ALL
)
SELECT
    row_number() OVER (ORDER BY tier DESC)::INTEGER AS tier_rank,
    ['Poor (<50)', 'Fair (50-74)', 'Good (75-99)', 'Excellent (100)'][tier] AS quality_tier,
    n AS record_count,
    ((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) * 0.01)::DECIMAL(5, 2) AS percentage
FROM tiers
