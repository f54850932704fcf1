SELECT
    serial_number,
    town,
    date_recorded,
    list_year,
    year(date_recorded - INTERVAL 9 MONTH)::INTEGER AS expected_list_year,
    sales_ratio,
    CASE WHEN assessed_value > 0 AND sale_amount > 0 THEN assessed_value::DOUBLE / sale_amount::DOUBLE END AS expected_ratio,
    coalesce(list_year <> expected_list_year, false) AS wrong_list_year,
    coalesce(abs(sales_ratio - expected_ratio) > 0.01, false) AS wrong_ratio
FROM {{_silver}}
WHERE wrong_list_year OR wrong_ratio
