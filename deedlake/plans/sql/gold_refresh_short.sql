WITH towns AS {{town_yearly_stats}}, trends AS {{quarterly_type_stats}}
SELECT
    format('Gold aggregation complete. Town stats aggregated: {} records. Property trends aggregated', count(*)) AS status,
    count(*) AS town_rows,
    (SELECT count(*) FROM trends) AS trend_rows,
    coalesce(sum(total_sales), 0)::BIGINT AS town_sales,
    (SELECT coalesce(sum(total_sales), 0)::BIGINT FROM trends) AS trend_sales
FROM towns
