-- Every row of a bronze-like input, typed and checked. The untouched row is the struct `raw`.
WITH numbers AS (
    SELECT
        raw,
        list_transform(
            [raw.list_year, replace(raw.assessed_value, ',', ''), replace(raw.sale_amount, ',', ''), raw.sales_ratio],
            lambda t: CASE
                WHEN regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN trim(t, ' ')
            END
        ) AS number,
        CASE
            WHEN regexp_full_match(raw.date_recorded, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *')
                AND NOT contains(raw.date_recorded, '0000')
            THEN try_strptime(trim(raw.date_recorded, ' '), '%m/%d/%Y')::DATE
        END AS day
    FROM {{input}} AS raw
),
checked AS (
    SELECT
        *,
        try_cast(number[3] AS DECIMAL(12, 2)) AS amount,
        CASE WHEN isfinite(try_cast(number[4] AS DOUBLE)) THEN number[4]::DOUBLE END AS ratio,
        coalesce(try_cast(number[3] AS DECIMAL(38, 0)) >= 2000, false) AS amount_ok,
        day IS NOT NULL AS date_ok,
        coalesce(trim(raw.town, ' ') <> '', false) AS town_ok,
        coalesce(trim(raw.address, ' ') <> '', false) AS address_ok
    FROM numbers
)
SELECT
    raw.serial_number,
    try_cast(try_cast(number[1] AS DECIMAL(38, 0)) AS INTEGER) AS list_year,
    day AS date_recorded,
    year(day)::INTEGER AS sale_year,
    month(day)::INTEGER AS sale_month,
    quarter(day)::INTEGER AS sale_quarter,
    upper(trim(raw.town, ' ')) AS town,
    trim(raw.address, ' ') AS address,
    try_cast(number[2] AS DECIMAL(12, 2)) AS assessed_value,
    amount AS sale_amount,
    ratio AS sales_ratio,
    CASE WHEN ratio > 0 THEN amount::DOUBLE / ratio END AS price_per_ratio,
    upper(trim(raw.property_type, ' ')) AS property_type,
    upper(trim(raw.residential_type, ' ')) AS residential_type,
    raw.non_use_code,
    raw.assessor_remarks,
    raw.opm_remarks,
    raw.location,
    amount_ok AND date_ok AND town_ok AS is_valid_sale,
    coalesce(trim(raw.non_use_code, ' '), '') = '' AS is_arms_length,
    25 * (amount_ok::INTEGER + date_ok::INTEGER + town_ok::INTEGER + address_ok::INTEGER) AS data_quality_score,
    amount_ok,
    date_ok,
    town_ok,
    address_ok,
    raw
FROM checked
