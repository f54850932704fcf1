WITH trimmed AS (
    SELECT
        file_id,
        list_transform(written, lambda f, i: nullif(if(f LIKE '"%', fields[i], trim(f, ' ' || chr(9))), '')) AS field
    FROM {{_csv_records}}
    WHERE NOT is_header AND record_text <> ''
)
SELECT
    file_id,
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
FROM trimmed
