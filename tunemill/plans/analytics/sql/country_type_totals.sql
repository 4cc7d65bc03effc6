SELECT coalesce(country, 'ALL') AS country, coalesce(type, 'ALL') AS type, count(*) AS row_count,
       count(DISTINCT track_id) AS track_count,
       count(DISTINCT track_id) FILTER (winner) AS winner_tracks
FROM ${enrich_tracks}
GROUP BY CUBE (country, type)
HAVING row_count > 0
