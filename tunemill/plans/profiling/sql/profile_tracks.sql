WITH complete AS ${complete_tracks},
     cells AS (WITH tracks AS (FROM complete) SELECT * FROM ${measure_cells})
SELECT 'rows' AS section, 'raw' AS item, count(*) AS n FROM tracks
UNION ALL SELECT 'rows', 'complete', count(*) FROM complete
UNION ALL SELECT 'rows', 'distinct', count(*)
          FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM complete)
UNION ALL SELECT 'rows', 'tracks', count(DISTINCT track_id) FROM complete
UNION ALL SELECT 'missing', column_name, missing_count
          FROM ${column_info} WHERE table_name = 'tracks'
UNION ALL SELECT 'explicit', 'true', count(*) FROM complete WHERE explicit
UNION ALL SELECT 'explicit', 'false', count(*) FROM complete WHERE NOT explicit
UNION ALL SELECT 'outliers', series, count(side) FROM ${fenced_cells} GROUP BY series
UNION ALL SELECT name, value, count(*)
          FROM (UNPIVOT complete ON artists, album_name, track_name, track_genre)
          GROUP BY name, value
          QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) <= 10
