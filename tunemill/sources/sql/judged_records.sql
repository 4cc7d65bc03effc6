-- All delivered CSV lines with their fields, the kind of value in each field, and a verdict.
WITH lines AS (
    SELECT 'track_csv' AS table_name, *,
           ',track_id,artists,album_name,track_name,popularity,duration_ms,explicit,danceability,'
           || 'energy,loudness,acousticness,valence,tempo,time_signature,track_genre' AS header,
           [6, 7, 15] AS integers, [9, 10, 11, 12, 13, 14] AS decimals, [8] AS booleans
    FROM track_csv
    UNION ALL
    SELECT 'award_csv', *,
           'year,title,published_at,updated_at,category,nominee,artist,workers,img,winner',
           [1], [], [10]
    FROM award_csv
), split AS (
    SELECT *, string_split(header, ',') AS names,
           regexp_extract_all(line || ',', ${csv_field} || ',', 1) AS raw,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN raw] AS unquoted,
           [CASE WHEN f NOT IN ${markers} THEN f END FOR f IN unquoted] AS fields
    FROM lines
), classed AS (
    SELECT *, [
        CASE WHEN f IS NULL THEN 'none'
             WHEN regexp_full_match(f, '[+-]?\d+') AND try_cast(f AS BIGINT) IS NOT NULL
                 THEN 'integer'
             WHEN regexp_full_match(f, ${decimal_notation}) THEN 'decimal'
             WHEN lower(f) IN ('true', 'false') THEN 'boolean'
             ELSE 'text' END FOR f IN fields] AS kinds
    FROM split
)
SELECT table_name, line_id, file_name, line, names, fields, kinds,
       [names[i] FOR i IN generate_series(1, len(names))
        IF (i IN integers AND kinds[i] NOT IN ('none', 'integer'))
        OR (i IN decimals AND kinds[i] NOT IN ('none', 'integer', 'decimal'))
        OR (i IN booleans AND kinds[i] NOT IN ('none', 'boolean'))] AS misfits,
       CASE WHEN line IN ('', header) THEN 'skipped'
            WHEN array_to_string(raw, ',') != line OR len(raw) != len(names) THEN 'bad_shape'
            WHEN len(misfits) > 0 THEN 'bad_type'
            ELSE 'good' END AS verdict
FROM classed
