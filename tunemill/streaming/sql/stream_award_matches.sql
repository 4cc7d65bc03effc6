WITH listings AS (
    SELECT row_no, lower(track_id) AS track_id,
           regexp_replace(lower(artists), ${padding}, '', 'g') AS artist_key
    FROM ${complete_tracks}
), records AS (
    SELECT artist_key, count(year) AS nominations, count(*) FILTER (winner) AS wins,
           max(year) AS last_year
    FROM (SELECT DISTINCT artist_key FROM listings)
    LEFT JOIN ${keyed_awards} ON artist_key IN (artist, nominee)
    GROUP BY artist_key
)
SELECT * FROM listings JOIN records USING (artist_key)
