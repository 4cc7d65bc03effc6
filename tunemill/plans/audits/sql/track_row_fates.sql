WITH complete AS ${complete_tracks}, kept AS (
    SELECT row_no, lower(track_id) AS track,
           CASE WHEN avg(popularity) OVER same_track NOT BETWEEN 0 AND 100 THEN 'out_of_range'
                WHEN row_no = min(row_no) OVER same_track THEN 'first' ELSE 'merged' END AS role
    FROM (SELECT min(row_no) AS row_no, * EXCLUDE (row_no) FROM complete GROUP BY ALL)
    WINDOW same_track AS (PARTITION BY lower(track_id))
)
SELECT row_no,
       if(row_no IN (SELECT row_no FROM complete), coalesce(role, 'duplicate'), 'incomplete')
           AS fate,
       CASE WHEN role != 'out_of_range' THEN track END AS clean_track_id
FROM tracks LEFT JOIN kept USING (row_no)
