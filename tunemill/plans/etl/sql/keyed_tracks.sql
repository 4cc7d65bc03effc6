-- The cleaned tracks with their join key stripped.
SELECT * REPLACE (regexp_replace(artists, ${padding}, '', 'g') AS artists) FROM ${clean_tracks}
