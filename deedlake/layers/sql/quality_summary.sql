SELECT
    count(*) AS total_records,
    sum(is_valid_sale::INTEGER)::BIGINT AS valid_sales,
    sum(is_arms_length::INTEGER)::BIGINT AS arms_length_sales,
    ((200 * sum(data_quality_score) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS avg_quality_score,
    min(date_recorded) AS earliest_sale,
    max(date_recorded) AS latest_sale
FROM {{_silver}}
