WITH reasons AS (
    SELECT list_where(
        ['Sale amount too low', 'Missing date', 'Missing town', 'Other'],
        [coalesce(sale_amount < 2000, false), NOT date_ok, NOT town_ok, true]
    )[1] AS invalid_reason
    FROM {{_checked}}
    WHERE serial_number IS NOT NULL AND NOT is_valid_sale
)
SELECT
    row_number() OVER (ORDER BY count(*) DESC, invalid_reason)::INTEGER AS reason_rank,
    invalid_reason,
    count(*) AS record_count
FROM reasons
GROUP BY invalid_reason
