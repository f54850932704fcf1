SELECT
    town,
    sale_year AS year,
    count(*) FILTER (raw.change_action = 'INSERT') AS inserted,
    count(*) FILTER (raw.change_action = 'DELETE') AS deleted,
    inserted - deleted AS net_sales,
    sum(if(raw.change_action = 'INSERT', sale_amount, -sale_amount))::DECIMAL(24, 2) AS net_volume
FROM {{_checked of (SELECT DISTINCT * FROM raw_sales_changes WHERE change_action IN ('INSERT', 'DELETE'))}}
WHERE serial_number IS NOT NULL AND is_valid_sale AND is_arms_length AND sale_amount > 0
GROUP BY town, sale_year
