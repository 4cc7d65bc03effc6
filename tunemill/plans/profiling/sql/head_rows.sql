SELECT * FROM ${nulled_tracks} ORDER BY row_no LIMIT 5
