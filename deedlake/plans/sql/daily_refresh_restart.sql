WITH ingested AS MATERIALIZED {{bronze_ingest}}
SELECT * FROM {{town_yearly_stats of ingested}}
