SELECT
    file_id,
    len(header)::INTEGER AS header_fields,
    coalesce(array_to_string(list_filter(expected, lambda name: NOT list_contains(header, name)), '|'), '') AS missing_headers,
    coalesce(array_to_string(list_filter(header, lambda name: NOT list_contains(expected, name)), '|'), '') AS extra_headers,
    header = expected AS standard_layout,
    count(*) FILTER (is_data) AS data_records,
    count(*) FILTER (NOT is_data AND NOT is_header) AS empty_records,
    count(*) FILTER (is_data AND len(fields) < len(header)) AS short_records,
    count(*) FILTER (is_data AND len(fields) > len(header)) AS long_records,
    count(*) FILTER (is_data AND contains(record_text, chr(10))) AS multiline_records
FROM (SELECT *, NOT is_header AND record_text <> '' AS is_data FROM {{_csv_records}})
GROUP BY file_id, header, expected
