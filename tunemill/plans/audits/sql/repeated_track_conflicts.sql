WITH complete AS ${complete_tracks}, variety AS (
    SELECT track_id, count(DISTINCT COLUMNS(* EXCLUDE (row_no, track_id)))
    FROM complete
    GROUP BY track_id
), differences AS (
    SELECT track_id,
           [name FOR name IN json_keys(to_json(variety))[2:] IF (to_json(variety) ->> name) != '1']
               AS names
    FROM variety
)
SELECT track_id, count(*) AS row_count, count(DISTINCT track_genre) AS genre_count,
       min(popularity) AS min_popularity, max(popularity) AS max_popularity,
       coalesce(array_to_string(names, ','), '') AS differing_columns
FROM complete JOIN differences USING (track_id)
GROUP BY track_id, names
HAVING row_count > 1
