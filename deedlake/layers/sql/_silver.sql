SELECT * EXCLUDE (amount_ok, date_ok, town_ok, address_ok, raw)
FROM {{_checked}}
WHERE serial_number IS NOT NULL
