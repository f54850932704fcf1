WITH bound AS (
    SELECT file_id, record_no, list_transform(expected, lambda name: fields[list_position(header, name)]) AS field
    FROM {{_csv_records}}
    WHERE NOT is_header AND record_text <> ''
),
stripped AS (
    SELECT * REPLACE (list_transform(field, lambda f: CASE
        WHEN f IS NULL THEN ''
        WHEN regexp_full_match(f, 'NA|N/A|n/a|#N/A|#NA|#N/A N/A|<NA>|NULL|null|None|-?(NaN|nan|1\.#IND|1\.#QNAN)') THEN ''
        ELSE regexp_replace(f, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
    END) AS field)
    FROM bound
),
cleaned AS (
    SELECT * REPLACE (list_transform(field, lambda f, i:
        if(i IN (6, 7, 8) AND regexp_full_match(f, '[+-]?(0+\.?0*|\.0+)([eE][+-]?[0-9]+)?'), '', f)
    ) AS field)
    FROM stripped
)
SELECT
    file_id,
    record_no,
    field[1] AS serial_number,
    field[2] AS list_year,
    field[3] AS date_recorded,
    field[4] AS town,
    field[5] AS address,
    field[6] AS assessed_value,
    field[7] AS sale_amount,
    field[8] AS sales_ratio,
    field[9] AS property_type,
    field[10] AS residential_type,
    field[11] AS non_use_code,
    field[12] AS assessor_remarks,
    field[13] AS opm_remarks,
    field[14] AS location
FROM cleaned
