WITH filings AS (
    SELECT DISTINCT town, address_key, sale_amount, serial_number, date_recorded FROM {{_priced}} WHERE address <> ''
)
SELECT
    town,
    address_key,
    sale_amount,
    a.serial_number AS first_serial,
    a.date_recorded AS first_date,
    b.serial_number AS second_serial,
    b.date_recorded AS second_date,
    (second_date - first_date)::INTEGER AS days_apart
FROM filings AS a
JOIN filings AS b USING (town, address_key, sale_amount)
WHERE first_serial <> second_serial AND (first_date, first_serial) < (second_date, second_serial) AND days_apart <= 14
