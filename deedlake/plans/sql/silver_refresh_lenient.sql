SELECT *
    EXCLUDE (amount_ok, date_ok, town_ok, address_ok, raw)
    REPLACE (amount_ok AND date_ok AND town IS NOT NULL AS is_valid_sale)
FROM {{_checked}}
WHERE serial_number IS NOT NULL
