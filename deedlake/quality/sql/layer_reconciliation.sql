WITH fates AS (
    SELECT
        sale_year,
        sale_amount,
        list_position(
            [serial_number IS NULL, NOT is_valid_sale, coalesce(sale_amount <= 0, true), NOT is_arms_length, true], true
        ) AS fate
    FROM {{_checked}}
)
SELECT
    sale_year,
    count(*) AS bronze_rows,
    count(*) FILTER (fate = 1) AS no_serial,
    count(*) FILTER (fate = 2) AS invalid,
    count(*) FILTER (fate = 3) AS unpriced,
    count(*) FILTER (fate = 4) AS not_arms_length,
    count(*) FILTER (fate = 5) AS gold_sales,
    coalesce(sum(sale_amount) FILTER (fate = 5), 0)::DECIMAL(24, 2) AS gold_volume
FROM fates
GROUP BY sale_year
