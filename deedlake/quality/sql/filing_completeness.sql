SELECT
    sale_year AS year,
    sale_month AS month,
    count(*) AS total_sales,
    avg(if(loaded_on <= last_day(date_recorded) + 30, 100, 0)) AS pct_within_30_days,
    avg(if(loaded_on <= last_day(date_recorded) + 90, 100, 0)) AS pct_within_90_days,
    avg(if(loaded_on <= last_day(date_recorded) + 365, 100, 0)) AS pct_within_365_days
FROM {{_delayed}}
WHERE serial_number IS NOT NULL AND is_valid_sale
GROUP BY sale_year, sale_month
