SELECT genre,
       (row_number() OVER (PARTITION BY genre ORDER BY track_count DESC, artist_key))::INT AS place,
       artist_key, track_count
FROM (
    SELECT lower(track_genre) AS genre,
           regexp_replace(lower(artists), ${padding}, '', 'g') AS artist_key,
           count(DISTINCT lower(track_id)) AS track_count
    FROM ${nulled_tracks}
    WHERE artist_key != '' AND track_id IS NOT NULL AND track_genre IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
