SELECT time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start, count(*) AS lookup_count,
       count(*) FILTER (good) AS good_count,
       count(*) FILTER (status = 200 AND NOT good) AS unreadable_count,
       count(*) FILTER (status != 200) AS error_count,
       count(*) FILTER (status IS NULL) AS silent_count
FROM (
    SELECT DISTINCT *, lookup_id IN (SELECT lookup_id FROM ${good_lookups}) AS good
    FROM artist_details
)
GROUP BY window_start
