WITH feed AS {{bronze_snapshot_changes}},
entries AS (
    SELECT 'before' AS kind, sale_year, is_valid_sale, sale_amount FROM {{_silver}}
    UNION ALL SELECT 'after', sale_year, is_valid_sale, sale_amount FROM {{_silver of raw_sales_reload}}
    UNION ALL SELECT raw.change_action, sale_year, NULL, NULL FROM {{_checked of feed}} WHERE serial_number IS NOT NULL
)
SELECT
    sale_year,
    count(*) FILTER (kind = 'before') AS rows_before,
    count(*) FILTER (kind = 'DELETE') AS deleted,
    count(*) FILTER (kind = 'INSERT') AS inserted,
    count(*) FILTER (kind = 'after') AS rows_after,
    deleted + inserted > 0 AS touched,
    count(*) FILTER (kind = 'after' AND is_valid_sale) AS valid_after,
    coalesce(sum(sale_amount) FILTER (kind = 'after' AND is_valid_sale), 0)::DECIMAL(24, 2) AS volume_after
FROM entries
GROUP BY sale_year
