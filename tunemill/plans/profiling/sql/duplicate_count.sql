WITH sets AS (
    SELECT 'tracks' AS table_name, 15 AS column_count, copies
    FROM (SELECT * EXCLUDE (row_no), count(*) AS copies FROM ${nulled_tracks} GROUP BY ALL)
    UNION ALL SELECT 'awards', 10, copies
    FROM (SELECT *, count(*) AS copies FROM ${extract_awards} GROUP BY ALL)
    UNION ALL SELECT 'artist_extracts', 12, copies
    FROM (SELECT * EXCLUDE (row_no), count(*) AS copies FROM ${nulled_artists} GROUP BY ALL)
)
SELECT table_name, sum(copies)::BIGINT AS row_count, column_count, count(*) AS distinct_count,
       row_count - distinct_count AS duplicate_count
FROM sets
GROUP BY table_name, column_count
