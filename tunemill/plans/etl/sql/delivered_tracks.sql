-- The extracted tracks in the shape of the track listing.
SELECT line_id AS row_no, * EXCLUDE (line_id) FROM ${extract_tracks}
