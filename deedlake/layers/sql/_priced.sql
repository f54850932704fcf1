-- `price` has room for half and quarter cents, which DuckDB's quantiles would otherwise drop.
SELECT
    *,
    sale_year AS year,
    sale_quarter AS quarter,
    sale_month AS month,
    sale_amount::DECIMAL(14, 4) AS price,
    regexp_replace(upper(address), ' +', ' ', 'g') AS address_key
FROM {{_silver}}
WHERE is_valid_sale AND sale_amount > 0
