WITH loaded AS MATERIALIZED (FROM raw_sales WHERE epoch_us(load_timestamp) < epoch_us(TIMESTAMP '2021-01-01')),
stacked AS (
    SELECT 'town_yearly_stats' AS table_name, * FROM {{town_yearly_stats of loaded}}
    UNION ALL BY NAME SELECT 'property_type_trends' AS table_name, * FROM {{property_type_trends of loaded}}
    UNION ALL BY NAME SELECT 'monthly_price_index' AS table_name, * FROM {{monthly_price_index of loaded}}
    UNION ALL BY NAME SELECT 'market_summary' AS table_name, * FROM {{market_summary of loaded}}
)
SELECT
    table_name, town, property_type, residential_type, year, quarter, month, metric_name,
    * EXCLUDE (table_name, town, property_type, residential_type, year, quarter, month, metric_name)
FROM stacked
