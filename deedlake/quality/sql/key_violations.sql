WITH keys (table_name, parts) AS (
    SELECT 'sales_validated', [serial_number] FROM {{_silver}}
    UNION ALL SELECT 'town_yearly_stats', [town, year::TEXT] FROM {{town_yearly_stats}}
    UNION ALL SELECT 'property_type_trends', [property_type, residential_type, year::TEXT, quarter::TEXT]
    FROM {{_quarterly_prices}}
    UNION ALL SELECT 'monthly_price_index', [year::TEXT, month::TEXT, property_type] FROM {{_monthly_prices}}
    UNION ALL SELECT 'market_summary', [metric_name] FROM {{market_summary}}
)
SELECT
    table_name,
    array_to_string(list_transform(parts, lambda part: coalesce(part, '<null>')), '|') AS key_text,
    if(list_count(parts) < len(parts), 'null_key', 'duplicate') AS problem,
    count(*) AS row_count
FROM keys
GROUP BY table_name, parts
HAVING row_count > 1 OR problem = 'null_key'
