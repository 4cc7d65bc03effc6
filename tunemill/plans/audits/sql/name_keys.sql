-- The name key of every row that has one, in each of the four columns that name artists.
SELECT source, regexp_replace(lower(text), ${padding}, '', 'g') AS name_key
FROM (
    SELECT 'track' AS source, artists AS text FROM tracks
    UNION ALL SELECT 'award_artist', artist FROM awards
    UNION ALL SELECT 'award_nominee', nominee FROM awards
    UNION ALL SELECT 'artist_name', name FROM artist_extracts
)
WHERE text NOT IN ${markers} AND name_key != ''
