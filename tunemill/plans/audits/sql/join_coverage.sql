SELECT in_tracks, as_artist, as_nominee, in_records, count(*) AS name_count,
       sum(track_rows)::BIGINT AS track_rows
FROM (
    SELECT bool_or(source = 'track') AS in_tracks, bool_or(source = 'award_artist') AS as_artist,
           bool_or(source = 'award_nominee') AS as_nominee,
           bool_or(source = 'artist_name') AS in_records,
           count(*) FILTER (source = 'track') AS track_rows
    FROM ${name_keys}
    GROUP BY name_key
)
GROUP BY ALL
