WITH tracks AS ${delivered_tracks}, artist_extracts AS ${crawled_artists}
SELECT 'extract_tracks' AS stage, count(*) AS row_count, true AS reused FROM tracks
UNION ALL SELECT 'extract_awards', count(*), true FROM awards
UNION ALL SELECT 'extract_artists', count(*), true FROM artist_extracts
UNION ALL SELECT 'clean_tracks', count(*), true FROM ${clean_tracks}
UNION ALL SELECT 'clean_awards', count(*), true FROM ${clean_awards}
UNION ALL SELECT 'clean_artists', count(*), true FROM ${clean_artists}
UNION ALL SELECT unnest(['merge', 'load', 'export']), count(*), false FROM ${enrich_tracks}
