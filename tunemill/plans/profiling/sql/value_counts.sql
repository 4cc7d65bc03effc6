SELECT track_id, count(*) AS n
FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM ${complete_tracks})
GROUP BY track_id
