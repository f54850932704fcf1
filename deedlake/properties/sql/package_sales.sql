SELECT
    town,
    date_recorded,
    sale_amount,
    count(DISTINCT address_key) AS lot_count,
    count(*) AS record_count,
    min(address_key) AS first_lot,
    (sum(assessed_value) FILTER (place = 1))::DECIMAL(24, 2) AS total_assessed,
    (sum(sale_amount) - sale_amount)::DECIMAL(24, 2) AS overstated_volume
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY town, date_recorded, sale_amount, address_key ORDER BY assessed_value DESC NULLS LAST
        ) AS place
    FROM {{_priced}}
    WHERE address <> ''
)
GROUP BY town, date_recorded, sale_amount
HAVING lot_count >= 2
