SELECT row_no, track_id, artists,
       nullif(count(track_id) OVER (PARTITION BY track_id), 0) > 1 AS track_id_repeated,
       nullif(count(artists) OVER (PARTITION BY artists), 0) > 1 AS artists_repeated
FROM ${nulled_tracks}
