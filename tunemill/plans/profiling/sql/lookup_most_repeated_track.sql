WITH listings AS ${nulled_tracks}
SELECT * FROM listings
WHERE track_id = (
    SELECT track_id FROM listings GROUP BY track_id ORDER BY count(track_id) DESC, track_id LIMIT 1)
