WITH artists AS (SELECT * EXCLUDE (row_no) FROM ${nulled_artists})
SELECT 'rows' AS section, 'raw' AS item, count(*) AS n FROM artists
UNION ALL SELECT 'rows', 'duplicated', coalesce(sum(copies), 0)::BIGINT
          FROM (SELECT *, count(*) AS copies FROM artists GROUP BY ALL) WHERE copies > 1
UNION ALL SELECT 'missing', column_name, missing_count
          FROM ${column_info} WHERE table_name = 'artist_extracts'
UNION ALL SELECT 'type', type, count(*) FROM artists WHERE type IS NOT NULL GROUP BY type
UNION ALL SELECT 'end_year', end_date[:4], count(*) FROM artists
          WHERE regexp_full_match(end_date, '\d{4}(-\d\d){0,2}') AND end_date >= '0001'
            AND try_cast((end_date || '-01-01')[:10] AS DATE) IS NOT NULL
          GROUP BY ALL
UNION ALL (SELECT 'country', country, count(*) AS n FROM artists WHERE country IS NOT NULL
           GROUP BY country ORDER BY n DESC, country LIMIT 10)
UNION ALL (SELECT 'genre', token, count(*) AS n FROM ${split_tokens} WHERE column_name = 'genres'
           GROUP BY token ORDER BY n DESC, token LIMIT 10)
