WITH before AS {{_filings of raw_sales}}, after AS {{_filings of raw_sales_reload}}
SELECT 'INSERT' AS change_action, * FROM (FROM after EXCEPT ALL FROM before)
UNION ALL
SELECT 'DELETE', * FROM (FROM before EXCEPT ALL FROM after)
