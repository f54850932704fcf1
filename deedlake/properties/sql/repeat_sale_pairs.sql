WITH sales AS (
    SELECT town, address_key, date_recorded, max(sale_amount) AS sale_amount
    FROM {{_market_sales}}
    WHERE address <> ''
    GROUP BY ALL
)
SELECT
    this.*,
    earlier.date_recorded AS prior_date,
    earlier.sale_amount AS prior_amount,
    (this.date_recorded - prior_date)::INTEGER AS held_days,
    100 * this.sale_amount / prior_amount - 100 AS gain_pct,
    held_days <= 365 AS is_quick_resale
FROM sales AS this
ASOF JOIN sales AS earlier
    ON this.town = earlier.town AND this.address_key = earlier.address_key AND this.date_recorded > earlier.date_recorded
