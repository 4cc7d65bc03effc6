WITH enriched AS ${enrich_tracks}, kept AS ${published_columns}
SELECT 'shape' AS section, 'rows' AS item, count(*) AS n FROM enriched
UNION ALL SELECT 'shape', 'columns', count(*) FROM kept
UNION ALL SELECT 'filled', column_name, filled_count FROM kept
UNION ALL SELECT 'winner', 'true', count(*) FROM enriched WHERE winner
UNION ALL SELECT 'winner', 'false', count(*) FROM enriched WHERE NOT winner
UNION ALL SELECT 'country', country, count(*) FROM enriched GROUP BY country
