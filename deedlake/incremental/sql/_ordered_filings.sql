-- Rows with a usable serial number; `place` counts them from the first filed. Null sorts lowest.
SELECT
    *,
    [*COLUMNS(* EXCLUDE (load_timestamp, source_file))] AS content,
    row_number() OVER (
        PARTITION BY serial_number ORDER BY load_timestamp, list_transform(content, lambda f: coalesce('+' || f, ''))
    ) AS place,
    count(*) OVER (PARTITION BY serial_number) AS filings
FROM {{input}}
WHERE trim(serial_number, ' ') <> ''
