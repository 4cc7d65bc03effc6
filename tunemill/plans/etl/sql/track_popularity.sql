WITH listings AS ${complete_tracks}, per_track AS (
    SELECT min(row_no) AS row_no, avg(popularity) AS mean,
           array_to_string(list_sort(list(DISTINCT track_genre)), ', ') AS genres
    FROM listings
    GROUP BY track_id
)
SELECT track_id, genres AS track_genre,
       listings.* EXCLUDE (row_no, track_id, track_genre, popularity), mean AS popularity_mean,
       CASE WHEN mean < 0 THEN NULL WHEN mean <= 20 THEN 'Very Low' WHEN mean <= 40 THEN 'Low'
            WHEN mean <= 60 THEN 'Medium' WHEN mean <= 80 THEN 'High'
            WHEN mean <= 100 THEN 'Very High' END AS popularity_category
FROM per_track JOIN listings ON listings.row_no = per_track.row_no
