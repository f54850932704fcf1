WITH target AS {{_silver}}, latest AS {{silver_deduplicate of raw_sales_increment}}
SELECT *, 'kept' AS merge_action FROM target ANTI JOIN latest USING (serial_number)
UNION ALL
SELECT * EXCLUDE (filings), if(serial_number IN (SELECT serial_number FROM target), 'updated', 'inserted') FROM latest
