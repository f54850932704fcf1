SELECT
    town,
    list_year,
    count(*) AS record_count,
    count(*) FILTER (NOT amount_ok) AS bad_amounts,
    count(*) FILTER (NOT date_ok) AS bad_dates,
    count(*) FILTER (NOT address_ok) AS bad_addresses,
    ((200 * sum(data_quality_score) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS avg_quality_score,
    median(delay)::DOUBLE AS median_delay_days,
    count(*) FILTER (delay > 90) AS late_filings
FROM {{_delayed}}
WHERE serial_number IS NOT NULL
GROUP BY town, list_year
