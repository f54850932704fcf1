-- Every exported record with its fields as `written` and as `fields` (unquoted), and its file's `header`.
WITH split AS (
    SELECT
        *,
        record_no = min(record_no) OVER (PARTITION BY file_id) AS is_header,
        regexp_extract_all(
            if(is_header, ltrim(record_text, chr(65279)), record_text) || ',', '("(?:[^"]|"")*"|[^,]*),', 1
        ) AS written
    FROM export_records
),
unquoted AS (
    SELECT *, list_transform(written, lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM split
)
SELECT
    *,
    first(fields) OVER (PARTITION BY file_id ORDER BY record_no) AS header,
    [
        'Serial Number', 'List Year', 'Date Recorded', 'Town', 'Address', 'Assessed Value', 'Sale Amount',
        'Sales Ratio', 'Property Type', 'Residential Type', 'Non Use Code', 'Assessor Remarks', 'OPM remarks', 'Location'
    ] AS expected
FROM unquoted
