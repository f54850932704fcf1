SELECT * FROM {{_filings of raw_sales}}
UNION
SELECT * FROM {{_filings of raw_sales_increment}}
