WITH ingested AS MATERIALIZED {{bronze_ingest}}
SELECT * FROM {{_table_counts of ingested}}
