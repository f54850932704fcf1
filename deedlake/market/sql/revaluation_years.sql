WITH study AS MATERIALIZED {{assessment_ratio_study}},
changes AS (
    SELECT
        this.town,
        this.list_year,
        this.total_sales,
        this.median_ratio,
        CASE WHEN least(this.total_sales, prior.total_sales) >= 10 THEN this.median_ratio / prior.median_ratio END AS ratio_change
    FROM study AS this
    LEFT JOIN study AS prior ON prior.town = this.town AND prior.list_year::BIGINT + 1 = this.list_year
)
SELECT
    *,
    median(ratio_change) OVER (PARTITION BY list_year) AS market_change,
    ratio_change / market_change AS assessment_jump,
    abs(assessment_jump - 1) > 0.1 AS is_revaluation
FROM changes
