SELECT line_id, fields[2] AS track_id, fields[3] AS artists, fields[4] AS album_name,
       fields[5] AS track_name,
       try_cast(fields[6] AS BIGINT) AS popularity,
       try_cast(fields[7] AS BIGINT) AS duration_ms,
       lower(fields[8]) = 'true' AS explicit,
       try_cast(fields[9] AS DOUBLE) AS danceability,
       try_cast(fields[10] AS DOUBLE) AS energy,
       try_cast(fields[11] AS DOUBLE) AS loudness,
       try_cast(fields[12] AS DOUBLE) AS acousticness,
       try_cast(fields[13] AS DOUBLE) AS valence,
       try_cast(fields[14] AS DOUBLE) AS tempo,
       try_cast(fields[15] AS BIGINT) AS time_signature,
       fields[16] AS track_genre
FROM ${judged_records}
WHERE table_name = 'track_csv' AND verdict = 'good'
