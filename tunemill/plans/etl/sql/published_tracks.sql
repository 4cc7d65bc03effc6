-- The enriched tracks as consumers get them; pruned columns are all null.
SELECT * REPLACE (nullif(type, 'N/A') AS type, nullif(country, 'N/A') AS country)
FROM ${enrich_tracks}
