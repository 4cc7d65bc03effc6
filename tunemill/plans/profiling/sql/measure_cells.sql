-- Every cell of the nine track measures, null unless it is finite.
SELECT row_no, track_id, series, CASE WHEN isfinite(number) THEN number END AS value
FROM (
    SELECT row_no, track_id, COLUMNS([
        'popularity', 'duration_ms', 'danceability', 'energy', 'loudness', 'acousticness',
        'valence', 'tempo', 'time_signature'])::DOUBLE
    FROM tracks
) UNPIVOT INCLUDE NULLS (number FOR series IN (COLUMNS(* EXCLUDE (row_no, track_id))))
