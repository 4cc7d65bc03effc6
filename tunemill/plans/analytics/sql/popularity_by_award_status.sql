SELECT CASE WHEN wins > 0 THEN 'winner' WHEN nominations > 0 THEN 'nominated' ELSE 'none' END
           AS award_status,
       popularity_category, count(*) AS track_count,
       count(*) / sum(count(*)) OVER (PARTITION BY award_status) AS share
FROM ${keyed_tracks} JOIN ${artist_scorecard} ON artist_key = artists
GROUP BY award_status, popularity_category
