SELECT
    raw.* EXCLUDE (source_file),
    array_to_string(
        list_where(['serial', 'amount', 'date', 'town'], [serial_number IS NULL, NOT amount_ok, NOT date_ok, NOT town_ok]),
        ','
    ) AS failed_checks
FROM {{_checked}}
WHERE serial_number IS NULL OR NOT is_valid_sale
