WITH evidence AS (
    SELECT upper(regexp_replace(address, ' +', ' ', 'g')) AS address_key, min(town) AS only_town
    FROM {{_silver}}
    WHERE is_valid_sale AND address <> ''
    GROUP BY ALL
    HAVING count(DISTINCT town) = 1
),
rejected AS (SELECT *, trim(date_recorded, ' ') AS filed FROM {{invalid_sales_quarantine}}),
repaired AS MATERIALIZED (
    SELECT rejected.* REPLACE (
        if(failed_checks LIKE '%town%', coalesce(only_town, town), town) AS town,
        regexp_replace(sale_amount, '^ *\$', '') AS sale_amount,
        CASE
            WHEN regexp_full_match(filed, '\d{4}-\d\d-\d\d') THEN concat_ws('/', filed[6:7], filed[9:10], filed[:4])
            WHEN regexp_full_match(filed, '\d+/\d+/\d{4} \d\d:\d\d') THEN filed[:-7]
            WHEN regexp_full_match(filed, '\d+/\d+/\d\d') THEN filed[:-3] || '20' || filed[-2:]
            ELSE filed
        END AS date_recorded
    )
    FROM rejected
    LEFT JOIN evidence ON address_key = upper(regexp_replace(trim(address, ' '), ' +', ' ', 'g'))
)
SELECT
    serial_number,
    raw.load_timestamp,
    raw.failed_checks,
    town,
    date_recorded,
    sale_amount,
    concat_ws(
        ',', if(serial_number IS NULL, 'serial', NULL), if(amount_ok, NULL, 'amount'), if(date_ok, NULL, 'date'), if(town_ok, NULL, 'town')
    ) AS remaining_checks,
    remaining_checks = '' AS is_recovered
FROM {{_checked of repaired}}
