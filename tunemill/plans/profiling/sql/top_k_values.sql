SELECT table_name, column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, filled_text))::INT
           AS place,
       filled_text AS value, count(*) AS n
FROM ${source_cells}
WHERE filled_text IS NOT NULL AND column_name IN (
    'artists', 'album_name', 'track_name', 'track_genre',
    'category', 'nominee', 'artist', 'country')
GROUP BY table_name, column_name, filled_text
QUALIFY place <= 10
