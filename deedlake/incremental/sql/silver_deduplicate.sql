WITH winners AS (SELECT * FROM {{_ordered_filings}} WHERE place = filings)
SELECT * EXCLUDE (amount_ok, date_ok, town_ok, address_ok, raw), raw.filings
FROM {{_checked of winners}}
