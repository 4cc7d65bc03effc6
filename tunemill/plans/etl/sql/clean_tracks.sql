WITH distinct_rows AS (
    SELECT min(row_no) AS row_no, * EXCLUDE (row_no) FROM ${complete_tracks} GROUP BY ALL
), per_track AS (
    SELECT min(row_no) AS row_no, avg(popularity) AS mean,
           array_to_string(list_sort(list(DISTINCT lower(track_genre))), ', ') AS genres
    FROM distinct_rows
    GROUP BY lower(track_id)
)
SELECT lower(track_id) AS track_id, genres AS track_genre, lower(artists) AS artists,
       lower(album_name) AS album_name, lower(track_name) AS track_name, duration_ms, explicit,
       danceability, energy, loudness, acousticness, valence, tempo, time_signature,
       CASE WHEN mean <= 20 THEN 'very low' WHEN mean <= 40 THEN 'low' WHEN mean <= 60 THEN 'medium'
            WHEN mean <= 80 THEN 'high' ELSE 'very high' END AS popularity_category
FROM per_track JOIN distinct_rows USING (row_no)
WHERE mean BETWEEN 0 AND 100
