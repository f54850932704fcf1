SELECT *
FROM (
    SELECT * FROM (SELECT DISTINCT * FROM {{_filings}})
    WHERE trim(serial_number, ' ') <> ''
    QUALIFY count(*) OVER (PARTITION BY serial_number) = 1
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (serial_number)))
