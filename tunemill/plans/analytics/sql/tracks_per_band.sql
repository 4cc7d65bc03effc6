SELECT popularity_category, count(*) AS track_count FROM ${clean_tracks} GROUP BY ALL
