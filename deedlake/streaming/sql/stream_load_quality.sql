SELECT
    date_trunc('week', loaded_on)::DATE AS week_start,
    raw.source_file,
    count(*) AS record_count,
    count(*) - count(serial_number) AS no_serial,
    count(serial_number) FILTER (is_valid_sale) AS valid_sales,
    count(serial_number) FILTER (delay > 90) AS late_filings,
    (
        (200 * sum(data_quality_score) FILTER (serial_number IS NOT NULL) + count(serial_number))
        // (2 * count(serial_number)) * 0.01
    )::DECIMAL(5, 2) AS avg_quality_score
FROM {{_delayed}}
GROUP BY 1, 2
