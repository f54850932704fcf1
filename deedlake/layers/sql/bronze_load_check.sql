SELECT
    row_number() OVER (ORDER BY count(*) DESC, town NULLS FIRST)::INTEGER AS town_rank,
    town,
    count(*) AS record_count,
    (SELECT count(*) FROM raw_sales) AS total_records
FROM raw_sales
GROUP BY town
QUALIFY town_rank <= 5
