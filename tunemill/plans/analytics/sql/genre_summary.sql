SELECT lower(track_genre) AS genre, count(*) AS track_count, avg(explicit::INT) AS explicit_share,
       median(duration_ms::DOUBLE) AS median_duration_ms, avg(popularity) AS mean_popularity,
       avg(danceability) AS mean_danceability, avg(energy) AS mean_energy,
       avg(valence) AS mean_valence
FROM (
    SELECT * FROM ${complete_tracks}
    WHERE isfinite(COLUMNS('danceability|energy|loudness|acousticness|valence|tempo'))
    QUALIFY row_number() OVER (PARTITION BY lower(track_id), lower(track_genre) ORDER BY row_no) = 1
)
GROUP BY genre
