SELECT layer, table_name, record_count, coalesce(sales, 0)::BIGINT AS sales_covered
FROM (
    SELECT 'bronze', 'raw_sales', count(*), count(*) FROM {{input}}
    UNION ALL SELECT 'silver', 'sales_validated', count(*), count(*) FILTER (is_valid_sale) FROM {{_silver}}
    UNION ALL SELECT 'gold', 'town_yearly_stats', count(*), sum(total_sales) FROM {{town_yearly_stats}}
    UNION ALL SELECT 'gold', 'property_type_trends', count(*), sum(total_sales) FROM {{property_type_trends}}
    UNION ALL SELECT 'gold', 'monthly_price_index', count(*), sum(sales_volume) FROM {{monthly_price_index}}
    UNION ALL SELECT 'gold', 'market_summary', count(*), max(metric_number::BIGINT) FILTER (metric_name = 'total_sales')
    FROM {{market_summary}}
) AS counts (layer, table_name, record_count, sales)
