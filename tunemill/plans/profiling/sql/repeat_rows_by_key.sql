SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY row_no) AS occurrence
FROM ${nulled_tracks}
WHERE track_id IS NOT NULL
QUALIFY occurrence > 1
