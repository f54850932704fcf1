SELECT serial_number, column_name, before.value AS old_value, after.value AS new_value
FROM {{_unambiguous_fields of raw_sales}} AS before
JOIN {{_unambiguous_fields of raw_sales_reload}} AS after USING (serial_number, column_name)
WHERE before.value IS DISTINCT FROM after.value
